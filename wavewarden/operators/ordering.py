"""Skew-resistant running aggregates and window frames over ordered groups.

A window partitioned by a key sends all of that key's rows to one task, which stalls the job when
a single series or run holds a large share of the data. `OrderedGroups` splits these skewed groups:

1. A small sample identifies the skewed groups and provides their range boundaries. The rows between
   two boundaries form a *segment*, and consecutive segments form a *part*, which one task sorts.
2. A small table holds each segment's aggregates and the cumulative aggregates of earlier segments.
3. The window is evaluated within each part and combined with those cumulative aggregates. For
   frames with a lookback, the segments immediately preceding a part are also replicated into it.

Rows are shuffled once, and small groups are not split. The boundaries affect only the load balance
between tasks, never the results.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    monotonically_increasing_id,
    rand,
    struct,
)

from wavewarden.functions.columns import with_sql
from wavewarden.scratch import (
    broadcast_if_small,
    cached,
    materialize,
    materialize_to_parquet,
)
from wavewarden.session import get_rows_per_task, task_count

SEGMENT_ROWS_SETTING = "spark.wavewarden.segmentRows"

_DEFAULT_SEGMENT_ROWS = 4096
_SEGMENTS_PER_PART = 16
_LONG_GROUP_SEGMENTS = 4 * _SEGMENTS_PER_PART
# Segments grow with the data to keep their count and total boundary size near these limits, which
# bound every broadcast below. Larger segments mean fewer segments per part.
_MAX_SEGMENTS = 500_000
_MAX_CUT_BYTES = 2**26
_MAX_TASK_ROWS = 8_000_000

_SO_FAR = "ROWS UNBOUNDED PRECEDING"
_BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_THROUGHOUT = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over `rows`, grouped by `keys` and sorted within each group by `order`.

    Create instances with `balanced`, or directly if every group is known to be small. Rows of
    skewed groups have a `_group` and a `_segment`, and `cut_rows` contains only those rows.
    """

    rows: DataFrame
    keys: list[str]
    order: list[str]
    tasks: int | None = None
    cut_rows: DataFrame | None = None
    segments_per_part: int = _SEGMENTS_PER_PART

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        keys: list[str],
        order_cols: list[str],
        like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Eagerly sample `df` and split the groups that are too large for one task.

        If `keys` is empty, all rows form one group. If `df` is an aggregate with one row per `keys`
        and `order_cols`, pass its input as `like`, which is cheaper to sample.
        """
        if not keys:
            # Catalyst would constant-fold a literal key and fall back to a nested loop join.
            constant_key_sql = f"hash({order_cols[0]}) & 0"
            like = None if like is None else with_sql(like, _all=constant_key_sql)
            return cls.balanced(
                with_sql(df, _all=constant_key_sql), ["_all"], order_cols, like
            )

        segment_rows = rows_per_segment(df)
        task_rows = min(get_rows_per_task(df.sparkSession), _MAX_TASK_ROWS)
        sample = (df if like is None else like).select(
            *keys, struct(*order_cols).alias("_cut")
        )
        with cached(sample.sample(1 / segment_rows, seed=1)) as sample:
            n_sampled, n_skewed_rows, skewed_bytes = _sample_stats(
                sample, keys, len(order_cols)
            )
            # A power of two aligns tasks with hash buckets, so each task writes few files.
            n_tasks = max(
                min(
                    task_count(df.sparkSession),
                    2 ** (max(n_sampled, 1).bit_length() - 1),
                ),
                math.ceil(n_sampled * segment_rows / task_rows),
            )
            if not n_skewed_rows:
                return cls(df, keys, order_cols, n_tasks)
            subsample_fraction = min(
                1.0, _MAX_SEGMENTS / n_skewed_rows, _MAX_CUT_BYTES / skewed_bytes
            )
            boundaries = _cut_points(sample, keys, subsample_fraction)

        max_boundaries, max_ties = boundaries.selectExpr(
            "max(size(_cuts))", "max(_tied)"
        ).first()
        if max_boundaries is None:
            return cls(df, keys, order_cols, n_tasks)
        if like is None and max_ties > _SEGMENTS_PER_PART:
            # Boundaries cannot split ties, so add a salt, materialized to be stable across retries.
            salted = materialize(df.withColumn("_salt", rand()))
            return cls.balanced(salted, keys, [*order_cols, "_salt"])

        def assign_segments(join_type: str) -> DataFrame:
            joined = df.join(broadcast(boundaries.drop("_tied")), keys, join_type)
            with_sort_key = joined.withColumn("_place", struct(*order_cols))
            segmented = count_below(
                with_sort_key, "_cuts", "_place", max_boundaries, "_segment"
            )
            return segmented.drop("_cuts", "_place")

        max_segments_per_part = int(
            _MAX_TASK_ROWS / 2 * subsample_fraction / segment_rows
        )
        segments_per_part = min(max(max_segments_per_part, 1), _SEGMENTS_PER_PART)
        return cls(
            assign_segments("left"),
            keys,
            order_cols,
            n_tasks,
            assign_segments("inner"),
            segments_per_part,
        )

    def over(self, frame: str = "") -> str:
        """Return the SQL OVER clause for the output of `running`; using it adds no shuffle."""
        return f"OVER ({self._partition_by} ORDER BY {', '.join(self.order)} {frame})"

    def running(
        self,
        sums: dict[str, str] | None = None,
        maxima: dict[str, str] | None = None,
        lookback: int = 0,
    ) -> DataFrame:
        """Add running aggregates of SQL expressions within each group.

        Each entry in `sums` adds `<name>`, the inclusive cumulative sum, and `<name>_total`.
        Each entry in `maxima` adds `<name>`, the maximum over all preceding rows.

        With a `lookback`, `over` can access that many preceding rows from every row, using the
        first entry in `sums` as the row counter. Some rows are then duplicated until
        `drop_borrowed` is applied.
        """
        sums, maxima = sums or {}, maxima or {}
        exprs = {
            name: f"max({value}) {self.over(_BEFORE)}" for name, value in maxima.items()
        }
        for name, value in sums.items():
            exprs[name] = f"sum({value}) {self.over(_SO_FAR)}"
            exprs[f"{name}_total"] = f"sum({value}) {self.over(_THROUGHOUT)}"
        if self.cut_rows is None:
            return with_sql(self._shuffled(self.rows), **exprs)

        for name in maxima:
            exprs[name] = f"greatest({exprs[name]}, _before_{name})"
        for name in sums:
            exprs[name] += f" + coalesce(_before_{name}, 0)"
            exprs[f"{name}_total"] = (
                f"coalesce(_total_{name}, {exprs[f'{name}_total']})"
            )
        # Lookback frames often feed several plan branches, so materialize to avoid recomputation.
        skewed_df = materialize_to_parquet(self.cut_rows) if lookback else self.cut_rows
        segments = _build_segment_table(
            skewed_df, sums, maxima, lookback, self.segments_per_part
        )
        if lookback:
            skewed_df = skewed_df.join(
                broadcast(materialize(segments)), ["_group", "_segment"]
            )
            non_skewed_df = self.rows.filter("_group IS NULL").drop("_segment")
            df = skewed_df.unionByName(non_skewed_df, allowMissingColumns=True)
        else:
            df = self.rows.join(broadcast(segments), ["_group", "_segment"], "left")
        temp_cols = set(segments.columns) - {"_part", "_borrowed"}
        return with_sql(self._shuffled(df), **exprs).drop(*temp_cols)

    def drop_borrowed(self, df: DataFrame) -> DataFrame:
        """Remove the duplicate rows that `running` added for a lookback."""
        if "_borrowed" not in df.columns:
            return df
        return df.filter("_borrowed IS NOT TRUE").drop("_borrowed")

    def with_aggregates(self, df: DataFrame, aggregates: dict[str, str]) -> DataFrame:
        """Add group-level SQL aggregates to each row returned by `running`.

        Rows of skewed groups are read twice, so only those rows are eagerly materialized.
        """
        over_clause = f"OVER ({self._partition_by})"
        window_exprs = {
            name: f"{sql} {over_clause}" for name, sql in aggregates.items()
        }
        if self.cut_rows is None:
            return with_sql(df, **window_exprs)
        # Wrap the keys in a struct to make the join null-safe.
        skewed_df = materialize_to_parquet(df.filter("_part IS NOT NULL")).withColumn(
            "_key", struct(*self.keys)
        )
        group_aggs = skewed_df.groupBy("_key").agg(
            *[expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
        )
        skewed_df = skewed_df.join(
            broadcast_if_small(materialize(group_aggs)), "_key"
        ).drop("_key")
        return with_sql(df.filter("_part IS NULL"), **window_exprs).unionByName(
            skewed_df
        )

    @property
    def _partition(self) -> list[str]:
        return self.keys if self.cut_rows is None else [*self.keys, "_part"]

    @property
    def _partition_by(self) -> str:
        return f"PARTITION BY _hash, {', '.join(self._partition)}"

    def _shuffled(self, df: DataFrame) -> DataFrame:
        if self.tasks is not None:
            # Narrow rows compress so well that Spark's byte-based sizing would use too few tasks.
            df = df.repartition(self.tasks, *self._partition)
        # A leading numeric hash lets the sort separate groups without comparing string keys.
        return with_sql(df, _hash=f"xxhash64({', '.join(self._partition)})")


def with_row_number(
    df: DataFrame, keys: list[str], order_cols: list[str], name: str
) -> DataFrame:
    """Add `row_number` as a bigint column `name`, for groups of any size."""
    numbered = OrderedGroups.balanced(df, keys, order_cols).running({name: "1"})
    return numbered.select(*df.columns, name)


def split_by_group_size(
    df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in a task's memory and skewed groups (None if absent)."""
    max_group_rows = _LONG_GROUP_SEGMENTS * rows_per_segment(df)
    skewed_keys = materialize(
        df.groupBy(*keys).count().filter(f"count > {max_group_rows}")
    )
    if skewed_keys.isEmpty():
        return df, None
    skewed_keys = broadcast_if_small(skewed_keys)
    return df.join(skewed_keys, keys, "left_anti"), df.join(
        skewed_keys, keys, "left_semi"
    )


def count_below(
    df: DataFrame, array_col: str, value: str, max_length: int, name: str
) -> DataFrame:
    """Add column `name` with the number of elements in the sorted `array_col` less than `value`.

    Uses a binary search with one projection per step, which stays in generated code and never
    copies the array. Arrays must have at most `max_length` elements.
    """
    df = df.withColumn(name, lit(0))
    for step in (2**power for power in reversed(range(max_length.bit_length()))):
        increment_sql = (
            f"if(get({array_col}, {name} + {step - 1}) < {value}, {step}, 0)"
        )
        df = df.withColumn(name, expr(f"{name} + {increment_sql}"))
    return df


def rows_per_segment(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SEGMENT_ROWS_SETTING, str(_DEFAULT_SEGMENT_ROWS))
    )


def _sample_stats(sample: DataFrame, keys: list[str], n_order_cols: int) -> list[int]:
    """Return the sample's row count, and the row count and estimated bytes of its skewed groups."""
    row_bytes_sql = f"octet_length(string(struct({', '.join(keys)}, _cut))) + {8 * (n_order_cols + 2)}"
    group_stats = sample.groupBy(*keys).agg(
        expr("count(*) AS n"), expr(f"sum({row_bytes_sql}) AS bytes")
    )
    skew_filter = f"FILTER (WHERE n >= {_LONG_GROUP_SEGMENTS})"
    totals = group_stats.selectExpr(
        "sum(n)", f"sum(n) {skew_filter}", f"sum(bytes) {skew_filter}"
    ).first()
    return [total or 0 for total in totals]


def _cut_points(
    sample: DataFrame, keys: list[str], subsample_fraction: float
) -> DataFrame:
    """Return each skewed group's ID, sorted boundaries and highest count of any one boundary."""
    skewed_groups = (
        sample.groupBy(*keys).count().filter(f"count >= {_LONG_GROUP_SEGMENTS}")
    )
    return materialize(
        sample.sample(subsample_fraction, seed=2)
        .groupBy(*keys, "_cut")
        .count()
        .groupBy(*keys)
        .agg(
            expr("sort_array(collect_list(_cut)) AS _cuts"), expr("max(count) AS _tied")
        )
        .join(skewed_groups, keys, "left_semi")
        .withColumn("_group", monotonically_increasing_id())
    )


def _build_segment_table(
    df: DataFrame,
    sums: dict[str, str],
    maxima: dict[str, str],
    lookback: int,
    segments_per_part: int,
) -> DataFrame:
    """Build one row per segment and part that reads it, with the aggregates of preceding rows."""
    preceding_window = f"OVER (PARTITION BY _group ORDER BY _segment {_BEFORE})"
    segments = (
        df.groupBy("_group", "_segment")
        .agg(
            *[expr(f"sum({value}) AS _own_{name}") for name, value in sums.items()],
            *[expr(f"max({value}) AS _own_{name}") for name, value in maxima.items()],
        )
        .selectExpr(
            "*",
            f"_segment div {segments_per_part} AS _part",
            *[
                f"max(_own_{name}) {preceding_window} AS _before_{name}"
                for name in maxima
            ],
            *[
                f"coalesce(sum(_own_{name}) {preceding_window}, 0) AS _before_{name}"
                for name in sums
            ],
            *[
                f"sum(_own_{name}) OVER (PARTITION BY _group) AS _total_{name}"
                for name in sums
            ],
        )
    )
    if lookback:
        segments = _replicate_lookback_segments(segments, next(iter(sums)), lookback)
    # Running sums span a whole part, so every segment uses the offset of the part's first segment.
    part_window = "OVER (PARTITION BY _group, _part ORDER BY _segment)"
    return with_sql(
        segments,
        **{f"_before_{name}": f"first(_before_{name}) {part_window}" for name in sums},
    )


def _replicate_lookback_segments(
    segments: DataFrame, counter_col: str, lookback: int
) -> DataFrame:
    """Replicate each segment to the later parts that start within `lookback` rows of its end."""
    start_col = f"_before_{counter_col}"
    size_col = f"_own_{counter_col}"
    following_segments_sql = f"""collect_list(struct({start_col}, _part)) OVER (
        PARTITION BY _group, {size_col} > 0 ORDER BY _segment
        ROWS BETWEEN CURRENT ROW AND {lookback} FOLLOWING)"""
    target_parts_sql = f"filter(_ahead, later -> later.{start_col} < {start_col} + {size_col} + {lookback})._part"
    return (
        with_sql(segments, _ahead=following_segments_sql)
        .transform(with_sql, _reader=f"explode(array_distinct({target_parts_sql}))")
        .transform(with_sql, _borrowed="_reader != _part", _part="_reader")
        .drop("_ahead", "_reader")
    )
