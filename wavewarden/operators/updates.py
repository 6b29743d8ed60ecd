"""Single-pass batch computation of the per-trigger sliding window updates of a recorded stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wavewarden.functions.columns import with_sql
from wavewarden.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND
from wavewarden.operators.messages import (
    LATENESS_MINUTES,
    SLIDE_MINUTES,
    WINDOW_MINUTES,
)
from wavewarden.operators.ordering import OrderedGroups
from wavewarden.schema import SERIES_KEYS
from wavewarden.scratch import broadcast_if_small, materialize, materialize_to_parquet

TRIGGER_SECONDS = 30

_LENGTH = WINDOW_MINUTES * MICROS_PER_MINUTE
_SLIDE = SLIDE_MINUTES * MICROS_PER_MINUTE
_CUMULATIVE_WINDOW = (
    f"OVER (PARTITION BY {', '.join(SERIES_KEYS)}, start ORDER BY fired)"
)


def compute_window_updates(
    messages: DataFrame,
    trigger_seconds: int = TRIGGER_SECONDS,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataFrame:
    """Return one row per trigger and updated window, with the window's state after that trigger.

    A trigger fires at `trigger_at`, a multiple of `trigger_seconds`, and processes the decoded
    messages whose `arrived_at` falls in the preceding interval. `batch_id` numbers the triggers
    that received a message with a non-null event time. As in the streaming job, late messages are
    dropped from windows that end at or before the watermark, which is the maximum event time of
    earlier triggers minus `lateness_minutes`.

    Messages are pre-aggregated to count, mean and variance per series, trigger and slide, so each
    window has only a few rows per trigger regardless of message volume.
    """
    trigger_micros = trigger_seconds * MICROS_PER_SECOND
    slide_stats = materialize_to_parquet(
        messages.filter("ts IS NOT NULL")
        .groupBy(
            *SERIES_KEYS,
            expr(
                f"{_floor_micros_sql('arrived_at', trigger_micros)} + {trigger_micros} AS fired"
            ),
            expr(f"{_floor_micros_sql('ts', _SLIDE)} AS slide"),
        )
        .agg(
            expr("count(value) AS n"),
            expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            expr("if(min(value) = max(value), 0, var_pop(value)) AS variance"),
            expr("unix_micros(max(ts)) AS newest"),
        )
    )
    triggers = materialize(
        slide_stats.groupBy("fired").agg(F.max("newest").alias("newest"))
    )
    triggers = OrderedGroups.balanced(triggers, [], ["fired"]).running(
        sums={"number": "1"}, maxima={"front": "newest"}
    )
    watermark_sql = f"front - {lateness_minutes * MICROS_PER_MINUTE} AS cutoff"
    watermarks = materialize(
        triggers.selectExpr("fired", "number - 1 AS batch_id", watermark_sql)
    )
    window_starts_sql = f"sequence(slide - {_LENGTH - _SLIDE}, slide, {_SLIDE})"
    window_deltas = (
        slide_stats.join(broadcast_if_small(watermarks), "fired")
        .transform(with_sql, start=f"explode({window_starts_sql})")
        .filter(f"cutoff IS NULL OR start + {_LENGTH} > cutoff")
        # Center the sums on an early mean of the window to avoid precision loss on large values.
        .transform(with_sql, origin=f"first(mean, true) {_CUMULATIVE_WINDOW}")
        .groupBy(*SERIES_KEYS, "start", "fired", "batch_id", "origin")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n * (mean - origin)) AS offsets"),
            expr("sum(n * (variance + pow(mean - origin, 2))) AS squares"),
        )
    )
    window_states = with_sql(
        window_deltas,
        **{c: f"sum({c}) {_CUMULATIVE_WINDOW}" for c in ("n", "offsets", "squares")},
    )
    stddev_sql = "sqrt(greatest(squares - pow(offsets, 2) / n, 0) / (n - 1))"
    return window_states.selectExpr(
        "series_name",
        "category",
        "timestamp_micros(start) AS window_start",
        f"timestamp_micros(start + {_LENGTH}) AS window_end",
        "n AS n_values",
        "origin + try_divide(offsets, n) AS rolling_mean",
        f"if(n > 1, {stddev_sql}, NULL) AS rolling_std",
        "batch_id",
        "timestamp_micros(fired) AS trigger_at",
    )


def _floor_micros_sql(ts_col: str, interval_micros: int) -> str:
    return f"unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {interval_micros})"
