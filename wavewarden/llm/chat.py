"""Pack conversations into token prefix trees, so that shared turns are trained on only once.

Sorting conversations by their turns gives a depth-first traversal of the global prefix tree: each
one shares a prefix with its predecessor and adds the remaining turns. The sort is range
partitioned, which spreads even a very common prefix over many tasks. Each task splits its partition
into bounded trees. A conversation with a unique first turn forms its own tree and skips the sort.
"""

from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8, xxhash64

from wavewarden.llm import chat_template
from wavewarden.llm.batches import map_partitions
from wavewarden.llm.bpe import ByteBpe, broadcast_bpe
from wavewarden.llm.corpus import LAST_RANK, stage_to_scratch, text_or_empty
from wavewarden.operators.ordering import OrderedGroups
from wavewarden.session import task_count

TREE_TOKENS = 32_768
PART_BYTES = 131_072
TRAINED_ROLE = "assistant"

TREE_SCHEMA = """token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<
        start: int, end: int, n_conversations: int, ancestors: array<struct<start: int, end: int>>
    >>,
    conversations array<struct<conv_id: long, part: long, is_last: boolean, last_turn: int>>"""

_TREE_CONVERSATIONS = 256
_TOKENS_PER_BATCH = 250_000


def format_conversations(
    turns: DataFrame,
    bpe: ByteBpe,
    tree_tokens: int = TREE_TOKENS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one row per prefix tree.

    `token_ids` holds each turn once, in depth-first order. `position_ids` is each token's position
    in its own conversation, and `loss_mask` is set on the text of assistant turns. `turns` holds
    each turn's span and how many conversations share it. A token attends to earlier tokens in its
    turn and to the turn's `ancestors` intervals. `conversations` records each one's last turn.

    Conversations are added to a tree up to `tree_tokens`, but a tree always holds at least one.
    When a conversation crosses a multiple of `part_bytes`, its next turn starts a new `part` with
    no ancestors, and `is_last` marks the final part. Turns are never truncated or dropped.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and then text hash, and duplicate rows are kept as repeated turns. Rows with a null id form one
    conversation. Other columns are ignored.
    """
    get_bpe = broadcast_bpe(turns.sparkSession, bpe)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        bpe, tree = get_bpe(), _ConversationTree()
        for batch in batches:
            completed_trees = []
            for conversation in _tokenize_conversations(batch, bpe):
                if not tree.has_room(conversation["turns"], tree_tokens):
                    completed_trees.append(tree.as_row())
                    tree = _ConversationTree()
                tree.add(**conversation)
            yield completed_trees
        if tree.conversations:
            yield [tree.as_row()]

    return map_partitions(
        _sort_depth_first(_normalize_turns(turns), part_bytes), build_trees, TREE_SCHEMA
    )


def read_conversations(trees: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Reconstruct each conversation by decoding the tokens that its last turn can attend to.

    Returns `conv_id`, `part`, `is_last`, the `formatted` text, its `turns` of role and text, and
    `loss_text`, the unescaped text selected by the loss mask.
    """
    get_bpe = broadcast_bpe(trees.sparkSession, bpe)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        paths, n_tokens = [], 0
        for conversation, ids, mask in (
            path for batch in batches for path in _iter_conversation_paths(batch)
        ):
            paths.append((conversation, ids, ids[mask]))
            if (n_tokens := n_tokens + len(ids)) > _TOKENS_PER_BATCH:
                yield _decode_conversations(paths, get_bpe())
                paths, n_tokens = [], 0
        if paths:
            yield _decode_conversations(paths, get_bpe())

    schema = """conv_id long, part long, is_last boolean, formatted string,
        turns array<struct<role: string, text: string>>, loss_text string"""
    return map_partitions(trees.drop("position_ids"), decode_batches, schema)


class _ConversationTree:
    """A prefix tree built depth-first. `branch` holds the turns of the last conversation added."""

    def __init__(self):
        self.turns = []
        self.branch = []
        self.conversations = []
        self.n_tokens = 0

    def has_room(self, turns: list[dict], max_tokens: int) -> bool:
        n_shared = self._shared(turns)
        n_tokens = self.n_tokens + sum(
            len(turn["token_ids"]) for turn in turns[n_shared:]
        )
        is_full = (
            n_tokens > max_tokens or len(self.conversations) == _TREE_CONVERSATIONS
        )
        return not self.conversations or (n_shared > 0 and not is_full)

    def add(self, turns: list[dict], **conversation) -> None:
        del self.branch[self._shared(turns) :]
        for turn in turns[len(self.branch) :]:
            self._append(turn)
        for turn in self.branch:
            turn["n_conversations"] += 1
        self.conversations.append(
            conversation | {"last_turn": self.branch[-1]["number"]}
        )

    def as_row(self) -> dict:
        return {"turns": self.turns, "conversations": self.conversations} | {
            name: np.concatenate([turn[name] for turn in self.turns])
            for name in ("token_ids", "position_ids", "loss_mask")
        }

    def _shared(self, turns: list[dict]) -> int:
        matches = (
            node["content"] == turn["content"] for node, turn in zip(self.branch, turns)
        )
        return sum(takewhile(bool, matches))

    def _append(self, turn: dict) -> None:
        ancestors = _attention_intervals(self.branch[-1]) if self.branch else []
        position = sum(span["end"] - span["start"] for span in ancestors)
        size = len(turn["token_ids"])
        node = turn | {
            "number": len(self.turns),
            "start": self.n_tokens,
            "end": self.n_tokens + size,
            "n_conversations": 0,
            "ancestors": ancestors,
            "position_ids": np.arange(position, position + size, dtype=np.int32),
        }
        self.turns.append(node)
        self.branch.append(node)
        self.n_tokens += size


def _attention_intervals(turn: dict) -> list[dict]:
    """Return the token intervals of a turn and its ancestors, merging adjacent intervals."""
    spans = list(turn["ancestors"])
    start = (
        spans.pop()["start"]
        if spans and spans[-1]["end"] == turn["start"]
        else turn["start"]
    )
    return [*spans, {"start": start, "end": turn["end"]}]


def _normalize_turns(turns: DataFrame) -> DataFrame:
    """Return turns with a non-null `conversation` key and sort keys `turn`, `role` and `tie`."""
    role, text = (make_valid_utf8(text_or_empty(name)) for name in ("role", "text"))
    return turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        coalesce(col("turn").cast("long"), lit(LAST_RANK)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        xxhash64(text).alias("tie"),
    ).selectExpr("*", "coalesce(string(conv_id), '') AS conversation")


def _sort_depth_first(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations into parts, ordered so that parts with a common prefix are adjacent.

    Continuation parts are also sorted, which spreads a very long conversation across tasks.
    """
    parts = _split_conversations(turns, part_bytes).join(
        _find_shared_first_turns(turns), "conversation", "left"
    )
    is_standalone = expr("opening IS NULL AND part = 0")
    branches = (
        parts.filter(~is_standalone)
        .withColumn("path", expr("transform(turns, turn -> xxhash64(turn))"))
        .repartitionByRange(task_count(turns.sparkSession), "path", "conv_id", "part")
        .sortWithinPartitions("path", "conv_id", "part")
    )
    return (
        parts.filter(is_standalone)
        .union(branches.drop("path"))
        .drop("conversation", "opening")
    )


def _find_shared_first_turns(turns: DataFrame) -> DataFrame:
    """Return each `conversation` that shares its first turn, with that turn's hash as `opening`."""
    first_turn_hash = expr("min_by(xxhash64(role, tie), (turn, role, tie)) AS opening")
    first_turns = stage_to_scratch(turns.groupBy("conversation").agg(first_turn_hash))
    # Spark splits a skewed join only if both sides come straight from a shuffle.
    shared_turns = stage_to_scratch(
        first_turns.groupBy("opening").count().filter("count > 1")
    )
    return stage_to_scratch(first_turns.join(shared_turns, "opening", "left_semi"))


def _split_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return each `part` with `is_last` and ordered `turns`, collecting only one part per row."""
    size = f"octet_length(role) + octet_length(text) + {len(''.join(chat_template.render('', '')))}"
    ordered = OrderedGroups.balanced(turns, ["conversation"], ["turn", "role", "tie"])
    return (
        ordered.running({"reach": size})
        .groupBy(
            "conversation",
            "conv_id",
            expr(f"(reach - ({size})) div {part_bytes} AS part"),
        )
        .agg(
            expr("any(reach = reach_total) AS is_last"),
            expr("sort_array(collect_list(struct(reach, role, text))) AS turns"),
        )
        .withColumn("turns", expr("transform(turns, t -> struct(t.role, t.text))"))
    )


def _tokenize_conversations(batch: pa.RecordBatch, bpe: ByteBpe) -> list[dict]:
    """Return a batch's conversations with `content`, `token_ids` and `loss_mask` on each turn."""
    conversations = batch.to_pylist()
    turns = [turn for conversation in conversations for turn in conversation["turns"]]
    tokens = bpe.encode(
        pa.array([text for turn in turns for text in chat_template.render(**turn)])
    )
    ids = tokens.flatten().to_numpy()
    turn_offsets = tokens.offsets.to_numpy()[::3]
    segment_mask = np.ravel(
        [(False, turn["role"] == TRAINED_ROLE, False) for turn in turns]
    )
    mask = np.repeat(segment_mask, tokens.value_lengths())
    for turn, start, end in zip(turns, turn_offsets, turn_offsets[1:]):
        turn["content"] = turn["role"], turn["text"]
        turn["token_ids"], turn["loss_mask"] = ids[start:end], mask[start:end]
    return conversations


def _decode_conversations(
    paths: list[tuple[dict, np.ndarray, np.ndarray]], bpe: ByteBpe
) -> list[dict]:
    """Decode each conversation's full token sequence and the tokens selected by its loss mask."""
    conversations, *id_lists = zip(*paths)
    texts = (
        bpe.decode(pa.array(ids, pa.list_(pa.int32()))).cast(pa.string())
        for ids in id_lists
    )
    return [
        conversation
        | {"formatted": formatted, "turns": chat_template.parse(formatted)}
        | {"loss_text": chat_template.unescape(target)}
        for conversation, formatted, target in zip(
            conversations, *map(pa.Array.to_pylist, texts)
        )
    ]


def _iter_conversation_paths(
    trees: pa.RecordBatch,
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each conversation in each tree with its token ids and loss mask."""
    tree_metadata = trees.select(["turns", "conversations"]).to_pylist()
    for tree, ids, mask in zip(tree_metadata, trees["token_ids"], trees["loss_mask"]):
        ids = ids.values.to_numpy()
        mask = mask.values.to_numpy(zero_copy_only=False)
        for conversation in tree["conversations"]:
            spans = _attention_intervals(tree["turns"][conversation["last_turn"]])
            indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            yield conversation, ids[indices], mask[indices]
