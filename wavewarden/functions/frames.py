"""Column expressions for model input frames: arrays of time steps, each an array of features."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wavewarden.schema import FEATURES, WINDOW_SIZE

ACCEPTED = "ok"


def frame_status(
    frame: str, n_steps: int = WINDOW_SIZE, n_features: int = len(FEATURES)
) -> Column:
    """Validate a frame and return the first rejection reason, or `ACCEPTED` if it is valid."""
    return expr(f"""
        CASE
            WHEN {frame} IS NULL OR size({frame}) != {n_steps} THEN 'row_count'
            WHEN exists({frame}, step -> step IS NULL OR size(step) != {n_features})
                THEN 'row_width'
            WHEN exists(flatten({frame}), cell -> cell IS NULL OR abs(cell) >= double('inf'))
                THEN 'bad_value'
            ELSE '{ACCEPTED}'
        END""")


def feature_step() -> Column:
    """Pack a row's features into one time step of a frame, cast to float32 to match the model."""
    return expr(f"array({', '.join(f'float({name})' for name in FEATURES)})")
