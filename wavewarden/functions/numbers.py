"""Missing values, ratios, rounding and strict number parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    regexp_extract,
    try_divide,
    when,
)

_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"^[+-]?\d+\z"


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column | str) -> Column:
    return when(is_finite(number), col(number) if isinstance(number, str) else number)


def parse_decimal(text: Column) -> Column:
    """Parse `text` as a finite double, or return null. A plain cast would also accept `1f`."""
    return finite_or_null(regexp_extract(text, _DECIMAL_PATTERN, 0).try_cast("double"))


def parse_whole(text: Column) -> Column:
    return regexp_extract(text, _INTEGER_PATTERN, 0).try_cast("int")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(count: str, total: str) -> Column:
    """Return `count` as a percentage of `total`, rounded half up to two places via integer math."""
    return expr(f"((20000 * {count} + {total}) div nullif(2 * {total}, 0)) / 100")


def round_half_up(number: Column, places: int) -> Column:
    """Compute `floor(x * 10^places + 0.5) / 10^places` in doubles for cross-engine consistency."""
    shifted = number * float(10**places) + 0.5
    # Doubles this large are already integers and could overflow the long that `floor` returns.
    return (
        when(F.abs(shifted) < 2.0**53, floor(shifted)).otherwise(shifted) / 10**places
    )
