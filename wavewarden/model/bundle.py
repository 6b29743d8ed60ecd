"""Model bundles: weights packaged with their architecture, feature order and threshold."""

import hashlib
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from wavewarden.model.network import Architecture
from wavewarden.schema import FEATURES, WINDOW_SIZE
from wavewarden.sources.files import AtomicFile
from wavewarden.sources.tables import create_local_dataframe

_TENSOR_SCHEMA = "tensor_name string, shape array<int>, weights array<float>"


class BundleError(ValueError):
    """Raised when a model is missing or its weights do not match its config."""


@dataclass(frozen=True, eq=False)
class Bundle:
    """A trained autoencoder. Errors strictly above `threshold` are anomalies."""

    run_id: str
    architecture: Architecture
    weights: np.ndarray
    threshold: float = math.inf
    dropout: float = 0.0
    window_size: int = WINDOW_SIZE
    feature_cols: tuple[str, ...] = tuple(FEATURES)
    metrics: dict[str, float] = field(default_factory=dict)

    @classmethod
    def from_tensors(cls, config: dict, tensors: pa.Table) -> "Bundle":
        """Assemble a bundle from rows of `tensor_name`, `shape` and row-major `weights`."""
        architecture = Architecture(
            config["n_features"], config["hidden_size"], config["n_layers"]
        )
        expected_shapes = architecture.shapes
        rows_by_name = {row["tensor_name"]: row for row in tensors.to_pylist()}
        values = {
            name: np.array(row["weights"], "f4") for name, row in rows_by_name.items()
        }
        invalid_names = (rows_by_name.keys() ^ expected_shapes.keys()) | {
            name
            for name in rows_by_name.keys() & expected_shapes.keys()
            if tuple(rows_by_name[name]["shape"]) != expected_shapes[name]
            or values[name].size != math.prod(expected_shapes[name])
            or not np.isfinite(values[name]).all()
        }
        if invalid_names:
            raise BundleError(
                f"the weights of {config['run_id']} do not fit its config: {sorted(invalid_names)}"
            )
        return cls(
            run_id=config["run_id"],
            architecture=architecture,
            weights=np.concatenate([values[name] for name in expected_shapes]),
            threshold=config["threshold"],
            dropout=config["dropout"],
            window_size=config["window_size"],
            feature_cols=tuple(config["feature_cols"]),
            metrics=config.get("metrics", {}),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Bundle":
        config = AtomicFile(spark, f"{folder}/config.json").read_json()
        path = f"{folder}/{config['weights_file']}"
        if path.endswith(".parquet"):
            return cls.from_tensors(config, AtomicFile(spark, path).read_parquet())
        return cls.from_tensors(
            config, spark.read.schema(_TENSOR_SCHEMA).parquet(path).toArrow()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically replace the bundle in `folder`.

        The weights file is content-addressed, and the config that references it is written last.
        Readers therefore see either the old bundle or the new one, even if a save is interrupted.
        """
        weights_file = (
            f"weights-{hashlib.sha256(self.weights.tobytes()).hexdigest()[:16]}.parquet"
        )
        AtomicFile(spark, f"{folder}/{weights_file}").write_parquet(self.tensor_table())
        config = self.config() | {"weights_file": weights_file}
        AtomicFile(spark, f"{folder}/config.json").write_json(config)

    def config(self) -> dict:
        return {
            "run_id": self.run_id,
            **asdict(self.architecture),
            "dropout": self.dropout,
            "window_size": self.window_size,
            "feature_cols": list(self.feature_cols),
            "threshold": self.threshold,
            "metrics": self.metrics,
        }

    def tensor_table(self) -> pa.Table:
        tensors = self.architecture.tensors(self.weights)
        return pa.table(
            {
                "tensor_name": list(tensors),
                "shape": pa.array(
                    [t.shape for t in tensors.values()], pa.list_(pa.int32())
                ),
                "weights": pa.array(
                    [t.ravel() for t in tensors.values()], pa.list_(pa.float32())
                ),
            }
        )


def validate_bundles(configs: DataFrame, weights: DataFrame) -> DataFrame:
    """Count missing, unexpected and malformed tensors per config, and flag loadable bundles."""
    input_size = "if(side = 'encoder' AND depth = 0, n_features, hidden_size)"
    layer = f"""array(
        (side || '.weight_ih_l' || depth, array(4 * hidden_size, {input_size})),
        (side || '.weight_hh_l' || depth, array(4 * hidden_size, hidden_size)),
        (side || '.bias_ih_l' || depth, array(4 * hidden_size)),
        (side || '.bias_hh_l' || depth, array(4 * hidden_size)))"""
    layer_indices = (
        "filter(sequence(0, n_layers), depth -> depth BETWEEN 0 AND n_layers - 1)"
    )
    modules = "array('encoder', 'decoder')"
    layers = (
        f"transform({modules}, side -> transform({layer_indices}, depth -> {layer}))"
    )
    output = """array(('output_layer.weight', array(n_features, hidden_size)),
                      ('output_layer.bias', array(n_features)))"""
    expected = configs.selectExpr(
        "run_id",
        f"inline(flatten(flatten({layers})) || {output}) AS (tensor_name, due_shape)",
    ).withColumn(
        "due_size", expr("aggregate(due_shape, 1L, (size, extent) -> size * extent)")
    )
    actual = weights.selectExpr(
        "run_id",
        "tensor_name",
        "shape",
        "size(weights) AS size",
        "forall(weights, weight -> abs(weight) < float('inf')) IS TRUE AS finite",
    )
    is_valid = "shape <=> due_shape AND size = due_size AND finite"
    return (
        expected.join(actual, ["run_id", "tensor_name"], "full")
        .groupBy("run_id")
        .agg(
            expr("sum(due_size) AS n_parameters"),
            expr("int(count_if(size IS NULL)) AS n_missing"),
            expr("int(count_if(due_size IS NULL)) AS n_unexpected"),
            expr(
                f"int(count_if(size + due_size IS NOT NULL AND NOT ({is_valid}))) AS n_malformed"
            ),
        )
        .filter("n_parameters IS NOT NULL")
        .withColumn("loadable", expr("n_missing + n_unexpected + n_malformed = 0"))
    )


def get_latest_bundle(configs: DataFrame, weights: DataFrame) -> Bundle:
    """Return the most recently saved bundle, breaking ties by highest run id."""
    return _from_tables(_get_latest_config(configs), weights)


def save_latest_tensors(configs: DataFrame, weights: DataFrame, folder: str) -> None:
    """Save the latest model like `Bundle.save`, but write its tensors from the executors."""
    config = _get_latest_config(configs).asDict() | {
        "weights_file": f"weights-{uuid.uuid4().hex}"
    }
    del config["saved_at"]
    tensors = weights.filter(col("run_id") == config["run_id"]).drop("run_id")
    tensors.write.parquet(f"{folder}/{config['weights_file']}")
    AtomicFile(configs.sparkSession, f"{folder}/config.json").write_json(config)


def load_tensors(spark: SparkSession, folder: str) -> tuple[dict, DataFrame]:
    """Load the config and one row per tensor from `folder`, validating without collecting them."""
    config = AtomicFile(spark, f"{folder}/config.json").read_json()
    tensors = spark.read.schema(_TENSOR_SCHEMA).parquet(
        f"{folder}/{config['weights_file']}"
    )
    config_row = {
        name: config[name]
        for name in ("run_id", "n_features", "hidden_size", "n_layers")
    }
    schema = "run_id string, n_features int, hidden_size int, n_layers int"
    weights = tensors.withColumn("run_id", lit(config["run_id"]))
    validation = validate_bundles(
        create_local_dataframe(spark, schema, [config_row]), weights
    ).first()
    if not validation.loadable:
        raise BundleError(
            f"the weights of {config['run_id']} do not fit its config: {validation}"
        )
    return config, tensors


def loadable_bundles(configs: DataFrame, weights: DataFrame) -> Iterator[Bundle]:
    loadable = validate_bundles(configs, weights).filter("loadable")
    for config in configs.join(loadable, "run_id", "left_semi").collect():
        yield _from_tables(config, weights)


def _get_latest_config(configs: DataFrame) -> Row:
    config = configs.orderBy(desc("saved_at"), desc("run_id")).first()
    if config is None:
        raise BundleError("no model has been saved")
    return config


def _from_tables(config: Row, weights: DataFrame) -> Bundle:
    tensors = weights.filter(col("run_id") == config.run_id).toArrow()
    return Bundle.from_tensors(config.asDict(), tensors)
