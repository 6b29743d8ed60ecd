"""Digests of tokenizer output, for comparing runs without storing or transferring all of it."""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, when

from wavewarden.llm import bpe, chat
from wavewarden.llm.batches import map_partitions
from wavewarden.session import task_count

_ROWS_PER_BATCH = 10_000
_DIGEST_FIELDS = ("turns", "loss")


def token_digests(docs: DataFrame, tokenizer: bpe.ByteBpe) -> DataFrame:
    """Encode and decode each text, returning `token_ids` and SHA-256 digests of both results.

    `ids_sha256` hashes the comma-separated decimal ids, and `decoded_sha256` hashes the decoded
    bytes. `n_chars` is the end offset of the last token.
    """
    return bpe.encode(docs, tokenizer, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(bytes, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(ends, -1), 0)) AS n_chars",
        "token_ids",
    )


def conversation_digests(turns: DataFrame, tokenizer: bpe.ByteBpe) -> DataFrame:
    """Round-trip conversations through token prefix trees and return the digests of each.

    `turns_sha256` hashes role, newline, text and newline for each of the `n_turns` turns.
    `loss_sha256` and `loss_chars` are the hash and length of the text selected by the loss mask.
    `formatted_chars` is the length of the fully rendered conversation.
    """
    trees = chat.format_conversations(turns, tokenizer)
    parts = chat.read_conversations(trees, tokenizer).selectExpr(
        "conv_id",
        "part",
        "part = 0 AND is_last AS is_whole",
        "size(turns) AS n_turns",
        "length(loss_text) AS loss_chars",
        "length(formatted) AS formatted_chars",
        r"binary(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')) AS turns",
        "binary(loss_text) AS loss",
    )
    # Hash single-part conversations before repartitioning to avoid shuffling their text.
    is_single_part = col("is_whole")
    parts = parts.withColumns(
        {
            f"{name}_sha256": when(is_single_part, sha2(name, 256))
            for name in _DIGEST_FIELDS
        }
        | {name: when(~is_single_part, col(name)) for name in _DIGEST_FIELDS}
    )
    partitioned = parts.repartition(task_count(turns.sparkSession), "conv_id")
    schema = """conv_id long, n_turns long, turns_sha256 string,
        loss_chars long, loss_sha256 string, formatted_chars long"""
    return map_partitions(
        partitioned.sortWithinPartitions("conv_id", "part"), _digest_parts, schema
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Hash each conversation's parts incrementally and in order, since SHA-256 is sequential."""

    def hash_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        sums = Counter()
        hashers = {name: hashlib.sha256() for name in _DIGEST_FIELDS}
        for part in parts:
            if part["is_whole"]:
                return part
            sums.update(
                {
                    name: part[name]
                    for name in ("n_turns", "loss_chars", "formatted_chars")
                }
            )
            for name, hasher in hashers.items():
                hasher.update(part[name])
        digests = {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        return {"conv_id": conv_id, **sums, **digests}

    parts = (part for batch in batches for part in batch.to_pylist())
    rows = (
        hash_conversation(*group)
        for group in groupby(parts, lambda part: part["conv_id"])
    )
    while output_batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield output_batch
