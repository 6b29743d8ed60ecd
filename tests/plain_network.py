"""Reference LSTM autoencoder for tests, implemented directly from its equations in float64."""

import numpy as np

from wavewarden.model.bundle import Bundle


def reconstruct(bundle: Bundle, frames) -> np.ndarray:
    frames = np.asarray(frames, "f8")
    tensors = bundle.architecture.tensors(bundle.weights.astype("f8"))
    shape = (bundle.architecture.n_layers, len(frames), bundle.architecture.hidden_size)
    hidden, cell = np.zeros(shape), np.zeros(shape)

    def lstm_step(module: str, x: np.ndarray) -> np.ndarray:
        for k in range(len(hidden)):
            z = (
                x @ tensors[f"{module}.weight_ih_l{k}"].T
                + tensors[f"{module}.bias_ih_l{k}"]
            )
            z += (
                hidden[k] @ tensors[f"{module}.weight_hh_l{k}"].T
                + tensors[f"{module}.bias_hh_l{k}"]
            )
            i, f, g, o = np.split(z, 4, axis=1)
            cell[k] = _sigmoid(f) * cell[k] + _sigmoid(i) * np.tanh(g)
            hidden[k] = x = _sigmoid(o) * np.tanh(cell[k])
        return x

    timesteps = range(frames.shape[1])
    context = [lstm_step("encoder", frames[:, t]) for t in timesteps][-1]
    decoded = np.stack([lstm_step("decoder", context) for _ in timesteps], axis=1)
    return decoded @ tensors["output_layer.weight"].T + tensors["output_layer.bias"]


def errors(bundle: Bundle, frames) -> np.ndarray:
    return np.square(reconstruct(bundle, frames) - np.asarray(frames, "f8")).mean(
        axis=(1, 2)
    )


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))
