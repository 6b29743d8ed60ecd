"""Jobs that ingest landing files and readings into storage."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    to_date,
    when,
)

from wavewarden.operators.labels import tag_anomalies, tag_with_gaps
from wavewarden.operators.profile import (
    profile_from_gaps,
    series_profile,
    find_uniformly_sampled_categories,
)
from wavewarden.operators.readings import (
    dedupe_readings,
    repartition_by_time_range,
    select_categories,
)
from wavewarden.operators.timeline import filter_valid_readings
from wavewarden.schema import POINT_COLUMNS, SERIES_KEYS, TRAINING_CATEGORIES
from wavewarden.scratch import broadcast_if_small, materialize, materialize_to_parquet
from wavewarden.session import run_concurrently
from wavewarden.sources import landing
from wavewarden.sources.stored import StoredTable, save_csv, save_parquet
from wavewarden.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)


def load_label_windows(
    spark: SparkSession, label_dir: str, report_dir: str
) -> DataFrame:
    """Load the windows from all label documents, writing skipped entries to `label_problems`."""
    entries = materialize_to_parquet(
        landing.parse_label_entries(landing.read_label_documents(spark, label_dir))
    )
    rejected_entries = save_parquet(
        landing.label_problems(entries), f"{report_dir}/label_problems"
    )
    for reason, count in rejected_entries.groupBy("problem").count().collect():
        logger.warning("skipped %d label entries: %s", count, reason)
    return landing.label_windows(entries)


def load_delivery(
    spark: SparkSession,
    series_dir: str,
    label_dir: str,
    report_dir: str,
    categories: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load the readings and label windows of the given categories, parsing each input once."""
    readings, label_windows = run_concurrently(
        spark,
        lambda: materialize_to_parquet(
            landing.read_series_files(spark, series_dir, categories)
        ),
        lambda: load_label_windows(spark, label_dir, report_dir),
    )
    return readings, select_categories(label_windows, categories)


def save_profile(readings: DataFrame, output_dir: str) -> DataFrame:
    """Write the profile of every series as CSV to `<output_dir>/profile`, and return it."""
    profile = materialize(series_profile(readings))
    save_csv(profile, f"{output_dir}/profile")
    return profile


def ingest_series_folder(
    spark: SparkSession,
    series_dir: str,
    label_dir: str,
    output_dir: str,
    categories: Sequence[str] | None = TRAINING_CATEGORIES,
) -> DataFrame:
    """Overwrite `points`, `profile` and `labels` under `output_dir`, and return the tagged points.

    The stored points also include `gap_micros`, the time since the previous point, so that tagging
    and profiling share a single sort.
    """
    readings, label_windows = load_delivery(
        spark, series_dir, label_dir, output_dir, categories
    )
    label_windows = save_parquet(label_windows, f"{output_dir}/labels")
    gap_col = "gap_micros"
    points = save_parquet(
        tag_with_gaps(readings, label_windows, gap_col), f"{output_dir}/points"
    )
    save_csv(profile_from_gaps(points, gap_col), f"{output_dir}/profile")
    return points.drop(gap_col)


def export_training_categories(
    readings: DataFrame, label_windows: DataFrame, output_dir: str
) -> DataFrame:
    """Write the tagged `points` and the `labels` of uniformly sampled categories for training.

    Returns the series, point and anomaly counts of every category, and whether it was selected.
    """
    uniform_categories, tagged_points = run_concurrently(
        readings.sparkSession,
        lambda: materialize(
            find_uniformly_sampled_categories(readings).withColumn(
                "selected", lit(True)
            )
        ),
        lambda: materialize_to_parquet(tag_anomalies(readings, label_windows)),
    )
    uniform_categories = broadcast_if_small(uniform_categories)
    save_parquet(
        tagged_points.join(uniform_categories, "category", "left_semi"),
        f"{output_dir}/points",
    )
    save_parquet(
        label_windows.join(uniform_categories, "category", "left_semi"),
        f"{output_dir}/labels",
    )
    return (
        tagged_points.groupBy("category")
        .agg(
            count_distinct("series_name").alias("n_series"),
            F.count("*").alias("n_points"),
            F.sum("is_anomaly").alias("n_anomalies"),
        )
        .join(uniform_categories, "category", "left")
        .select("category", "selected", "n_series", "n_points", "n_anomalies")
        .fillna({"selected": False})
    )


class ReadingStore:
    """Table of readings keyed by series and timestamp.

    The table is partitioned by day so that a merge rewrites only the affected partitions. Each row
    records the delivery that last modified it and the change type.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = f"{SCHEMAS['readings']}, delivery string, change string, day date"
        self.table = StoredTable(spark, f"{location}/readings", schema, "day")

    def load(self, readings: DataFrame) -> None:
        """Overwrite the table with a deduplicated full load of historical readings."""
        null_audit_cols = ["string(NULL) AS delivery", "string(NULL) AS change"]
        self.table.replace(
            _with_day(dedupe_readings(readings).selectExpr("*", *null_audit_cols))
        )

    def merge(self, points: DataFrame, delivery_id: str) -> None:
        """Upsert the valid points of a delivery. This operation is idempotent."""
        points = materialize_to_parquet(
            filter_valid_readings(points).select(*POINT_COLUMNS)
        )
        incoming_rows = materialize_to_parquet(
            dedupe_readings(points).withColumnRenamed("value", "delivered")
        )
        affected_days = broadcast_if_small(
            materialize(points.selectExpr("to_date(ts) AS day").distinct())
        )
        is_unchanged = expr("delivered IS NULL OR delivered = value")
        change_type = expr("if(day IS NULL, 'inserted', 'updated')")

        def upsert(existing_rows: DataFrame) -> DataFrame:
            affected_rows = existing_rows.join(affected_days, "day", "left_semi")
            combined_rows = affected_rows.unionByName(
                incoming_rows, allowMissingColumns=True
            )
            # Each key has at most one existing and one incoming row, and only one of them
            # populates each column, so max() picks the non-null value.
            merge_cols = ("value", "delivery", "change", "day", "delivered")
            return _with_day(
                repartition_by_time_range(combined_rows)
                .groupBy("ts", *SERIES_KEYS)
                .agg(*[F.max(name).alias(name) for name in merge_cols])
                .select(
                    *SERIES_KEYS,
                    "ts",
                    coalesce("delivered", "value").alias("value"),
                    when(is_unchanged, col("delivery"))
                    .otherwise(delivery_id)
                    .alias("delivery"),
                    when(is_unchanged, col("change"))
                    .otherwise(change_type)
                    .alias("change"),
                )
            )

        self.table.rewrite_partitions(upsert)

    def outcomes(self, delivery_id: str) -> DataFrame:
        """Return the stored readings, marked as `inserted`, `updated` or `kept` by the delivery."""
        outcome = when(col("delivery") == delivery_id, col("change")).otherwise("kept")
        return self.table.read().select(*POINT_COLUMNS, outcome.alias("outcome"))


def _with_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("day", to_date("ts"))
