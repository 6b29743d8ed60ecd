"""Strict JSON object parsing. Spark's built-in parser ignores content after the first value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
    xxhash64,
)


def parse_strict_json_object(text: Column, schema: str, string_field: str) -> Column:
    """Parse `text` into a one-element array, or return null unless it is exactly one JSON object.

    The text is wrapped in a JSON array, followed by a sentinel object with the text's hash in
    `string_field`. The parser reaches the sentinel only after a complete object, and the hash
    prevents the input from spoofing it.
    """
    checksum = xxhash64(text).cast("string")
    json_array = concat(
        lit("["), text, lit(f',{{"{string_field}":"'), checksum, lit('"}]')
    )
    objects = from_json(json_array, f"array<{schema}>", {"allowSingleQuotes": "false"})

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = (size(parsed) == 2) & (get(parsed, 1)[string_field] == checksum)
        return when(is_valid, array(get(parsed, 0)))

    return transform(array(objects), extract_if_valid)[0]
