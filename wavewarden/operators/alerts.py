"""Aggregate flagged sequences into alert episodes, detection delays and top anomalous series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, unix_micros

from wavewarden.functions.numbers import is_finite
from wavewarden.functions.times import seconds_between
from wavewarden.operators.labels import filter_valid_windows
from wavewarden.operators.ordering import OrderedGroups
from wavewarden.schema import LABEL_WINDOW_COLUMNS, SERIES_KEYS
from wavewarden.scratch import broadcast_if_small, materialize

_RUN_SERIES_KEYS = ["run_id", *SERIES_KEYS]


def alert_episodes(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Merge consecutive flagged timestamps per run and series, so one incident raises one alert."""
    scores = scores.filter(is_finite("error"))
    scores_by_ts = (
        scores.groupBy(*_RUN_SERIES_KEYS, "end_ts")
        .agg(F.max("error").alias("error"), F.max("label").alias("label"))
        .join(
            broadcast_if_small(materialize(thresholds.select("run_id", "threshold"))),
            "run_id",
        )
    )
    # Gaps and islands: flagged rows in one episode share the same running count of unflagged rows.
    return (
        OrderedGroups.balanced(scores_by_ts, _RUN_SERIES_KEYS, ["end_ts"], like=scores)
        .running({"n_quiet": "int(error <= threshold)"})
        .filter("error > threshold")
        .groupBy(*_RUN_SERIES_KEYS, "n_quiet")
        .agg(
            F.min("end_ts").alias("first_ts"),
            F.max("end_ts").alias("last_ts"),
            count("*").alias("n_instants"),
            F.max("error").alias("peak_error"),
            (F.max("label") == 1).alias("is_true_alert"),
        )
        .drop("n_quiet")
    )


def incident_detection_delay(
    predictions: DataFrame, label_windows: DataFrame
) -> DataFrame:
    """Count the sequences ending in each labelled incident and compute the time to first alert.

    `predictions` has the series keys, `end_ts` and `is_anomaly`. A single sweep in descending time
    order reads running counts at each incident's boundaries. This avoids a range join between
    incidents and sequences, no matter how many overlap.
    """
    boundaries = "stack(2, window_end, -1, window_start, 1) AS (end_ts, edge)"
    events = (
        filter_valid_windows(label_windows)
        .select(*LABEL_WINDOW_COLUMNS)
        .distinct()
        .selectExpr("*", boundaries, "0 AS is_anomaly")
        .unionByName(
            predictions.selectExpr(*SERIES_KEYS, "end_ts", "is_anomaly", "0 AS edge"),
            allowMissingColumns=True,
        )
        .withColumn("age", -unix_micros("end_ts"))
    )
    earliest_alert = "timestamp_micros(-max(alert_age))"
    return (
        OrderedGroups.balanced(events, SERIES_KEYS, ["age", "edge"])
        .running(
            sums={"sequences": "int(edge = 0)", "alerts": "is_anomaly"},
            maxima={"alert_age": "if(is_anomaly = 1, age, NULL)"},
        )
        .filter("edge != 0")
        .groupBy(*LABEL_WINDOW_COLUMNS)
        .agg(
            expr("sum(edge * sequences) AS n_sequences"),
            expr("sum(edge * alerts) AS n_flagged"),
            expr(
                f"if(sum(edge * alerts) > 0, {earliest_alert}, NULL) AS first_alert_ts"
            ),
        )
        .withColumn("delay_seconds", seconds_between("window_start", "first_alert_ts"))
    )


def top_anomalous_series(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` series with the highest peak error in each run and category."""
    peak = """max_by(struct(error AS peak_error, end_ts AS peak_ts, label),
                     struct(error, -unix_micros(end_ts), label))"""
    ranking = Window.partitionBy("run_id", "category").orderBy(
        desc("peak_error"), "series_name"
    )
    return (
        scores.filter(is_finite("error"))
        .groupBy(*_RUN_SERIES_KEYS)
        .agg(expr(peak).alias("peak"))
        .select(*_RUN_SERIES_KEYS, "peak.*")
        .withColumn("place", row_number().over(ranking))
        .filter(col("place") <= k)
        .select(
            "run_id",
            "category",
            "place",
            "series_name",
            "peak_error",
            "peak_ts",
            "label",
        )
    )
