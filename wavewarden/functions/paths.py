"""Helpers for series file paths: `<category>/<series_name>.csv`, with names used verbatim."""

from urllib.parse import urlsplit

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

# Spark's readers skip names that start with `.` or `_`, and fail on names that contain a colon.
_READABLE_NAME_PATTERN = "[^/:._][^/:]*+"


def is_series_path(path: str) -> Column:
    has_one_slash = (
        f"contains({path}, '/') AND substring_index({path}, '/', 2) = {path}"
    )
    return expr(
        f"{has_one_slash} AND NOT startswith({path}, '/') AND endswith({path}, '.csv')"
    )


def parse_series_path(path: str) -> list[Column]:
    """Extract the `category` and `series_name` columns from a series path."""
    filename = f"substring_index({path}, '/', -1)"
    return [
        expr(f"substring_index({path}, '/', 1) AS category"),
        expr(f"left({filename}, length({filename}) - length('.csv')) AS series_name"),
    ]


def relative_path(uri: str, folder_uri: str) -> Column:
    """Decode a percent-encoded URI from Spark's readers into a path relative to the folder."""
    return _percent_decode(regexp_replace(uri, f"{_folder_pattern(folder_uri)}/", ""))


def is_readable_path(path: str) -> Column:
    """Check whether Spark's built-in readers accept a relative file path."""
    return col(path).rlike(
        rf"^{_READABLE_NAME_PATTERN}(?:/{_READABLE_NAME_PATTERN})*\z"
    )


def is_readable_at_depth(uri: str, folder_uri: str, depth: int) -> Column:
    """Check whether a URI's path below the folder has exactly `depth` Spark-readable segments."""
    return col(uri).rlike(
        f"{_folder_pattern(folder_uri)}(?:/{_READABLE_NAME_PATTERN}){{{depth}}}$"
    )


def relative_path_at_depth(uri: str, depth: int) -> Column:
    """Return the relative path of a file at a known `depth`; much cheaper than `relative_path`."""
    return _percent_decode(substring_index(uri, "/", -depth))


def _folder_pattern(folder_uri: str) -> str:
    depth = urlsplit(folder_uri).path.rstrip("/").count("/")
    return f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}"


def _percent_decode(encoded: Column) -> Column:
    # Escape plus signs first: `url_decode` uses form encoding and would turn them into spaces.
    return url_decode(replace(encoded, lit("+"), lit("%2B")))
