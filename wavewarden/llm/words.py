"""Tokenization and shingling. Words are split on ASCII whitespace; only A-Z are lowercased."""

import string
from collections.abc import Callable, Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
)
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The seed of Spark's xxhash64, so that hashes from Python tasks and from SQL can be joined.
_SEED = 42


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    # In Java this character class is equivalent to the one in `WORD_PATTERN`, and matches faster.
    return regexp_extract_all(text, lit(r"\S+"), 0)


def build_shingles(words: Column, size: int) -> Column:
    """Return the space-joined n-grams of `size` words in order; empty if there are fewer words."""

    def to_shingles(words: Column) -> Column:
        starts = when(F.size(words) >= size, sequence(lit(0), F.size(words) - size))
        return transform(
            starts.otherwise(array()),
            lambda start: concat_ws(
                " ", *[words[start + offset] for offset in range(size)]
            ),
        )

    return let(words, to_shingles)


def iter_shingles(words: list[bytes], size: int) -> Iterator[bytes]:
    """Iterate over the same shingles as `build_shingles`, for use in Python tasks."""
    return map(b" ".join, zip(*[islice(words, offset, None) for offset in range(size)]))


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Return the `xxhash64` of each shingle from `iter_shingles`."""
    shingles = iter_shingles(words, size)
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64).view(
        np.int64
    )
