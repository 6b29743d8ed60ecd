"""JSON encoding and decoding, sliding-window statistics and lateness metrics for the live feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    inline_outer,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    window,
)

from wavewarden.functions.json_objects import parse_strict_json_object
from wavewarden.functions.numbers import finite_or_null
from wavewarden.functions.times import (
    MICROS_PER_MINUTE,
    format_iso_time,
    parse_iso_time,
    seconds_between,
)
from wavewarden.operators.ordering import OrderedGroups
from wavewarden.schema import POINT_COLUMNS, SERIES_KEYS
from wavewarden.session import compute_num_partitions

WINDOW_MINUTES = 60
SLIDE_MINUTES = 5
LATENESS_MINUTES = 10

_WINDOW_LENGTHS_PER_BLOCK = 24

# Parse the series keys as variants because a string field would also accept numbers and objects.
MESSAGE_SCHEMA = "timestamp string, value double, category variant, series_name variant"


def encode_messages(points: DataFrame) -> DataFrame:
    """Add `msg_key` (the series name) and `payload` (the point serialized as a JSON object)."""
    fields = struct(
        format_iso_time("ts").alias("timestamp"),
        finite_or_null("value").alias("value"),
        *SERIES_KEYS,
    )
    payload = to_json(fields, {"ignoreNullFields": "false"})
    return points.withColumns({"msg_key": col("series_name"), "payload": payload})


def decode_messages(records: DataFrame) -> DataFrame:
    """Parse `payload` into `ts`, `value`, `category` and `series_name`, in batch or streaming.

    An invalid field becomes null without affecting the others. If the payload is not a single
    complete JSON object, all four fields are null.
    """
    payload_text = try_validate_utf8(col("payload").cast("string"))
    message = parse_strict_json_object(
        col("_text"), f"struct<{MESSAGE_SCHEMA}>", "timestamp"
    )
    # The generator blocks predicate pushdown on the fields, so each payload is parsed only once.
    return (
        records.withColumn("_text", payload_text)
        .select(*records.columns, inline_outer(message))
        .select(
            *records.columns,
            parse_iso_time(col("timestamp")).alias("ts"),
            finite_or_null("value").alias("value"),
            *[_variant_string_or_null(name) for name in SERIES_KEYS],
        )
    )


def reject_reason() -> Column:
    """Return the rejection reason for a decoded message, or null if it is valid."""
    all_null_sql = " AND ".join(f"{name} IS NULL" for name in POINT_COLUMNS)
    field_cases_sql = " ".join(
        f"WHEN {name} IS NULL THEN 'bad_{name}'" for name in POINT_COLUMNS
    )
    return expr(
        f"CASE WHEN {all_null_sql} THEN 'unreadable_payload' {field_cases_sql} END AS reason"
    )


def sliding_stats(
    points: DataFrame,
    window_minutes: int = WINDOW_MINUTES,
    slide_minutes: int = SLIDE_MINUTES,
    windows_per_state: int = 1,
) -> DataFrame:
    """Compute the count, mean and sample standard deviation per series and sliding window.

    Supports batch and streaming input. These windows are time-based, whereas the model features
    with the same names use row-based windows.

    A streaming query can store `windows_per_state` consecutive windows in one state row, which is
    much cheaper when a micro-batch covers a long time range. Those windows are emitted together
    and accept late data until the last one closes. The value cannot change for a given checkpoint.
    """
    points = points.withColumn("value", finite_or_null("value"))
    if points.isStreaming and windows_per_state > 1:
        return _sliding_stats_by_window_group(
            points, window_minutes, slide_minutes, windows_per_state
        )
    if points.isStreaming:
        window_keys = [
            window("ts", f"{window_minutes} minutes", f"{slide_minutes} minutes")
        ]
        start_sql, end_sql = "window.start", "window.end"
    else:
        window_micros = window_minutes * MICROS_PER_MINUTE
        slide_micros = slide_minutes * MICROS_PER_MINUTE
        points = _with_window_starts(points, window_micros, slide_micros)
        window_keys = ["_block", "_start"]
        start_sql = "timestamp_micros(_start)"
        end_sql = f"timestamp_micros(_start + {window_micros})"
    return (
        points.groupBy("series_name", "category", *window_keys)
        .agg(*map(expr, _rolling_stats_aggs("value")))
        .selectExpr(
            "series_name",
            "category",
            f"{start_sql} AS window_start",
            f"{end_sql} AS window_end",
            "n_values",
            "rolling_mean",
            "rolling_std",
        )
    )


def lateness_audit(
    messages: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Report per category how far decoded messages lag the maximum event time seen before them.

    `n_late` counts messages that exceed the allowed lateness. `n_lost` counts those that arrived
    after their last window had closed.
    """
    last_start_sql = (
        f"unix_micros(ts) - pmod(unix_micros(ts), {SLIDE_MINUTES * MICROS_PER_MINUTE})"
    )
    close_delay_micros = (WINDOW_MINUTES + lateness_minutes) * MICROS_PER_MINUTE
    is_lost_sql = f"{last_start_sql} + {close_delay_micros} <= unix_micros(front)"
    return (
        OrderedGroups.balanced(messages.filter("ts IS NOT NULL"), [], ["msg_offset"])
        .running(maxima={"front": "ts"})
        .withColumn("lateness", greatest(seconds_between("ts", "front"), lit(0.0)))
        .groupBy("category")
        .agg(
            count("*").alias("n_messages"),
            expr("count_if(lateness > 0) AS n_out_of_order"),
            expr(f"count_if(lateness > {60 * lateness_minutes}) AS n_late"),
            expr(f"count_if({is_lost_sql}) AS n_lost"),
            F.max("lateness").alias("max_lateness_seconds"),
        )
    )


def _rolling_stats_aggs(value_sql: str) -> list[str]:
    is_constant_sql = f"count({value_sql}) > 1 AND min({value_sql}) = max({value_sql})"
    return [
        f"count({value_sql}) AS n_values",
        f"if({is_constant_sql}, min({value_sql}), avg({value_sql})) AS rolling_mean",
        f"if({is_constant_sql}, 0, stddev_samp({value_sql})) AS rolling_std",
    ]


def _sliding_stats_by_window_group(
    points: DataFrame, window_minutes: int, slide_minutes: int, n_windows: int
) -> DataFrame:
    """Compute `sliding_stats` with `n_windows` consecutive windows per aggregation group."""
    window_micros = window_minutes * MICROS_PER_MINUTE
    slide_micros = slide_minutes * MICROS_PER_MINUTE
    group_minutes = window_minutes + (n_windows - 1) * slide_minutes
    group_window = window(
        "ts", f"{group_minutes} minutes", f"{n_windows * slide_minutes} minutes"
    )
    window_structs = []
    for offset in range(0, n_windows * slide_micros, slide_micros):
        in_window_sql = f"_offset >= {offset} AND _offset < {offset + window_micros}"
        stats_sql = ", ".join(_rolling_stats_aggs(f"if({in_window_sql}, value, NULL)"))
        window_structs.append(
            f"struct({offset}L AS shift, bool_or({in_window_sql}) AS held, {stats_sql})"
        )
    start_sql = "unix_micros(window.start)"
    return (
        points.select(*POINT_COLUMNS, group_window)
        .selectExpr(
            *SERIES_KEYS, "window", "value", f"unix_micros(ts) - {start_sql} AS _offset"
        )
        .groupBy(*SERIES_KEYS, "window")
        .agg(expr(f"array({', '.join(window_structs)}) AS windows"))
        .selectExpr(*SERIES_KEYS, "window", "inline(windows)")
        .filter("held")
        .selectExpr(
            "series_name",
            "category",
            f"timestamp_micros({start_sql} + shift) AS window_start",
            f"timestamp_micros({start_sql} + shift + {window_micros}) AS window_end",
            "n_values",
            "rolling_mean",
            "rolling_std",
        )
    )


def _with_window_starts(
    points: DataFrame, window_micros: int, slide_micros: int
) -> DataFrame:
    """Return one row per point and window `_start`, partitioned by the start's time `_block`.

    Points are exploded into windows after the shuffle, so grouping by window avoids the second
    shuffle that Spark's `window` would require. All times are in microseconds.
    """
    block_micros = window_micros * _WINDOW_LENGTHS_PER_BLOCK
    lookback_micros = window_micros - 1
    blocks_sql = f"sequence((_at - {lookback_micros}) div {block_micros}, _at div {block_micros})"
    starts_sql = ", ".join(
        f"_last - {offset}" for offset in range(0, window_micros, slide_micros)
    )
    return (
        points.selectExpr(*SERIES_KEYS, "value", "unix_micros(ts) AS _at")
        .selectExpr("*", f"explode({blocks_sql}) AS _block")
        .repartition(
            compute_num_partitions(points.sparkSession, points.count()),
            *SERIES_KEYS,
            "_block",
        )
        .selectExpr("*", f"_at - pmod(_at, {slide_micros}) AS _last")
        .selectExpr("*", f"explode(array({starts_sql})) AS _start")
        .filter(
            f"_start div {block_micros} = _block AND _at - _start < {window_micros}"
        )
    )


def _variant_string_or_null(col_name: str) -> Column:
    return expr(
        f"if(schema_of_variant({col_name}) = 'STRING', string({col_name}), NULL) AS {col_name}"
    )
