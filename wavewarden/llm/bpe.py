"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to text.

The `tokenizers` library merges characters, so each byte is first mapped to a printable character.
Decoding reverses that mapping. A token may hold only part of a character, so the bytes of all
tokens are concatenated before UTF-8 decoding. Neither encoding nor decoding requires a shuffle.
"""

import base64
import functools
import itertools
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from wavewarden.llm.batches import (
    lengths_to_offsets,
    broadcast_model,
    get_bytes_and_offsets,
    map_batches,
    map_partitions,
)
from wavewarden.llm.corpus import text_or_empty

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern the rank files were trained with; merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IS_ASCII_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_WORDS_PER_PHRASE = 50
_PHRASES_PER_CALL = 100
_MAX_CACHE_BYTES = 2**23


def byte_characters() -> list[str]:
    """Map each byte to a character: visible Latin-1 to itself, the rest to code points from 256."""
    extra = map(chr, itertools.count(256))
    return [
        c if c.isprintable() and c != " " else next(extra) for c in map(chr, range(256))
    ]


@dataclass(eq=False)
class ByteBpe:
    """A tokenizer with an id-to-bytes lookup table whose last entry is U+FFFD, for unknown ids.

    Caches the token ids of the first few megabytes of distinct words that it encodes.
    """

    tokenizer: Tokenizer
    token_bytes: pa.BinaryArray
    known_words: pa.Array = field(
        default_factory=lambda: pa.array([], pa.large_string())
    )
    known_ids: pa.ListArray = field(
        default_factory=lambda: pa.array([], pa.list_(pa.int32()))
    )

    @classmethod
    def from_ranks(cls, path: str | None = None) -> "ByteBpe":
        """Load a local file of `<base64 token> <rank>` lines, by default from `TOKENIZER_DIR`."""
        path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        byte_to_char = byte_characters()
        ranks = {
            "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }
        # Rank files omit merges: two tokens that concatenate to a third merge at the third's rank.
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            token_bytes[rank] = bytes(map(char_to_byte.get, token))
        return cls(tokenizer, pa.array(token_bytes, pa.binary()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once."""
        data, byte_offsets = get_bytes_and_offsets(texts)
        is_split = _find_safe_split_offsets(data)
        is_split[byte_offsets] = True
        word_offsets = np.flatnonzero(is_split)
        words = _to_string_array(data, word_offsets).dictionary_encode()
        ids_by_word = self._ids_of_words(words.dictionary).take(words.indices)
        text_offsets = ids_by_word.offsets.take(
            np.searchsorted(word_offsets, byte_offsets)
        )
        return pa.ListArray.from_arrays(text_offsets, ids_by_word.values)

    def offsets(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start (inclusive) and end (exclusive) offsets in code points."""
        data, text_offsets = get_bytes_and_offsets(texts)
        char_counts = lengths_to_offsets(data & 0xC0 != 0x80).astype(np.int32)
        bounds = self._byte_bounds(ids.flatten().to_numpy())
        base = np.repeat(char_counts[text_offsets[:-1]], ids.value_lengths())
        starts = char_counts[bounds[:-1] + 1] - 1 - base
        ends = char_counts[bounds[1:]] - base
        return tuple(
            pa.ListArray.from_arrays(ids.offsets, values) for values in (starts, ends)
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        unk_id = len(self.token_bytes) - 1
        flat = ids.flatten().fill_null(unk_id).to_numpy()
        tokens = self.token_bytes.take(
            np.where((flat < 0) | (flat > unk_id), unk_id, flat)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(words, self.known_words).fill_null(-1).to_numpy().copy()
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(self.known_words) + np.arange(len(uncached))
        ids = pa.concat_arrays([self.known_ids, self._encode_words(uncached)])
        if self.known_words.nbytes + uncached.nbytes <= _MAX_CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, uncached]),
                ids,
            )
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, grouped into phrases where safe to reduce per-input tokenizer overhead."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, offsets = get_bytes_and_offsets(words)
        is_phrase_end = ~_find_safe_split_offsets(data)[offsets]
        is_phrase_end[::_WORDS_PER_PHRASE] = True
        phrases = _to_string_array(data, offsets[is_phrase_end])
        ids = [np.empty(0, np.int32)]
        for start in range(0, len(phrases), _PHRASES_PER_CALL):
            batch = phrases[start : start + _PHRASES_PER_CALL].to_pylist()
            ids += [
                np.array(enc.ids, np.int32)
                for enc in self.tokenizer.encode_batch_fast(batch)
            ]
        ids = np.concatenate(ids)
        return pa.ListArray.from_arrays(
            np.searchsorted(self._byte_bounds(ids), offsets), ids
        )

    def _byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(pc.binary_length(self.token_bytes).to_numpy()[ids])


@functools.lru_cache(maxsize=1)
def broadcast_bpe(spark: SparkSession, bpe: ByteBpe) -> Callable[[], ByteBpe]:
    """Reuse one broadcast across steps, since workers evict those their next step does not use."""
    return broadcast_model(spark, bpe)


def encode(docs: DataFrame, bpe: ByteBpe, round_trip: bool = False) -> DataFrame:
    """Return `doc_id`, `token_ids`, and each token's code point offsets as `starts` and `ends`.

    Returns one row per input row, regardless of id; other columns are ignored. Null text has no
    tokens, and invalid UTF-8 is replaced with U+FFFD. There are no special tokens. If a character
    is split across tokens, each of their spans includes it.

    `round_trip` adds the `bytes` column of `decode` without a second Python process per task.
    """
    get_bpe = broadcast_bpe(docs.sparkSession, bpe)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        bpe = get_bpe()
        for batch in batches:
            ids = bpe.encode(batch["text"])
            starts, ends = bpe.offsets(batch["text"], ids)
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": ids,
                "starts": starts,
                "ends": ends,
            }
            yield columns | ({"bytes": bpe.decode(ids)} if round_trip else {})

    texts = docs.select("doc_id", make_valid_utf8(text_or_empty("text")).alias("text"))
    schema = "doc_id long, token_ids array<int>, starts array<int>, ends array<int>"
    if round_trip:
        schema += ", bytes binary"
    return map_partitions(texts, encode_batches, schema)


def decode(tokens: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode `token_ids`, adding or replacing the raw `bytes` and their UTF-8 `text`.

    A null list decodes to empty text. Null or unknown ids decode to U+FFFD. Incomplete characters,
    such as those left by truncating a sequence, also become U+FFFD in `text`.
    """
    get_bpe = broadcast_bpe(tokens.sparkSession, bpe)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("bytes", get_bpe().decode(batch["token_ids"]))

    tokens = tokens.drop("bytes")
    decoded = map_batches(
        tokens, decode_batch, f"{tokens.schema.toDDL()}, bytes binary"
    )
    return decoded.withColumn("text", make_valid_utf8(col("bytes").cast("string")))


def _find_safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Flag offsets where whitespace follows non-whitespace; no `SPLIT_PATTERN` match spans them."""
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = _IS_ASCII_SPACE.take(data[1:]) & ~_MAY_END_SPACE.take(data[:-1])
    return is_safe


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )
