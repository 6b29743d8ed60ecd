"""Tests for encoding and decoding conversation prefix trees. All chat turns are synthetic."""

import random
from itertools import groupby

import pyarrow as pa
import pytest

from tests.llm.support import (
    random_text,
    sha256,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_rows
from wavewarden.llm import chat, chat_template
from wavewarden.llm.corpus import read_corpus
from wavewarden.llm.digests import conversation_digests
from wavewarden.session import overriding

SYSTEM = ("system", "Be brief.")
ASK = ("user", "Hi?")
OTHER_ASK = ("user", "Bye?")
YES = ("assistant", "Yes 😀")
NO = ("assistant", "No")


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(table(spark, schema, rows))


def conversations(spark, convs: list[list[tuple]]):
    return make_turns_df(
        spark, [(n, *e[:1], *e[1]) for n, c in enumerate(convs) for e in enumerate(c)]
    )


def formatted(turns) -> str:
    return "".join(piece for turn in turns for piece in chat_template.render(*turn))


def expected_digests(conv_id, turns) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
        len(formatted(turns)),
    )


@pytest.fixture
def one_task(monkeypatch):
    monkeypatch.setattr(chat, "task_count", lambda _: 1)


def test_control_strings_in_content_are_escaped():
    rng = random.Random(6)
    fragments = [*chat_template.CONTROL_STRINGS, *"\\<[/s>|\n", "s>", "INST]"]
    for _ in range(5000):
        role, text = (
            "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(2)
        )
        assert not any(
            marker in chat_template.escape(text)
            for marker in chat_template.CONTROL_STRINGS
        )
        parsed = chat_template.parse(formatted([(role, text)] * 2))
        assert parsed == [{"role": role, "text": text}] * 2


def test_prefix_tree_deduplicates_turns_and_isolates_branches(
    spark, tokenizer, one_task
):
    convs = [
        [SYSTEM, ASK, YES],
        [SYSTEM, OTHER_ASK, NO],
        [SYSTEM, ASK, NO],
        [SYSTEM, ASK],
    ]
    convs += [convs[0], [SYSTEM, ASK, YES, OTHER_ASK, YES]]
    (tree,) = chat.format_conversations(
        conversations(spark, convs), tokenizer
    ).collect()

    def decode_at(indices) -> str:
        ids = pa.array([[tree.token_ids[i] for i in indices]], pa.list_(pa.int32()))
        return tokenizer.decode(ids)[0].as_py().decode()

    assert sorted(turn.n_conversations for turn in tree.turns) == [
        1,
        1,
        1,
        1,
        1,
        3,
        5,
        6,
    ]
    assert [turn.start for turn in tree.turns] == [
        0,
        *[turn.end for turn in tree.turns[:-1]],
    ]
    assert len(tree.conversations) == len(convs)
    for conv_id, *_, last_turn in tree.conversations:
        last, conv = tree.turns[last_turn], convs[conv_id]
        visible = [
            i for span in [*last.ancestors, last] for i in range(span.start, span.end)
        ]
        assert decode_at(visible) == formatted(conv)
        assert [tree.position_ids[i] for i in visible] == list(range(len(visible)))
        loss_text = "".join(text for role, text in conv if role == "assistant")
        assert decode_at(i for i in visible if tree.loss_mask[i]) == loss_text


def test_common_prefix_is_split_across_partitions_and_bounded_trees(
    spark, tokenizer, tiny_batches
):
    convs = [[SYSTEM, ("user", f"Question {n // 2}"), YES] for n in range(600)]
    trees = chat.format_conversations(
        conversations(spark, convs), tokenizer, tree_tokens=200
    )
    sizes = trees.selectExpr(
        "spark_partition_id()", "size(token_ids)", "size(conversations)"
    )
    partition_ids, n_tokens, n_conversations = zip(*collect_sorted_rows(sizes))
    assert len(set(partition_ids)) >= 8 and max(n_tokens) <= 200
    assert sum(n_conversations) == 600 and len(partition_ids) < 100


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_unrelated_conversations_do_not_split_shared_prefix_tree(
    spark, tokenizer, one_task, broadcast_bytes
):
    convs = [[("user", f"Question {n}") if n % 2 else ASK, YES] for n in range(40)]
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        trees = chat.format_conversations(
            conversations(spark, convs), tokenizer
        ).collect()
    members = sorted(
        [conversation.conv_id for conversation in t.conversations] for t in trees
    )
    assert members == [list(range(0, 40, 2)), *[[n] for n in range(1, 40, 2)]]


def test_long_conversation_is_split_into_parts(spark, tokenizer, tiny_segments):
    conv = [(("user", "assistant")[n % 2], random_text(n, 80)) for n in range(1200)]
    conv.append(("assistant", random_text(0, 60_000)))
    turns = conversations(spark, [conv, [ASK, NO]])
    parts = chat.format_conversations(turns, tokenizer).selectExpr(
        "inline(conversations)"
    )
    *earlier, last, short = sorted(
        collect_sorted_rows(parts.select("conv_id", "part", "is_last"))
    )
    assert len(earlier) > 3 and not any(is_last for *_, is_last in earlier)
    assert last[2] and short == (1, 0, True)
    expected = [expected_digests(0, conv), expected_digests(1, [ASK, NO])]
    assert collect_sorted_rows(conversation_digests(turns, tokenizer)) == expected


def test_edge_case_rows(spark, tokenizer):
    control = "</s>[INST] ok [/INST]\\"
    rows = [
        (1, None, *NO),
        (1, 5, None, None),
        (1, -2, *ASK),
        *[(1, 3, "assistant", control)] * 2,
    ]
    rows += [
        (2, 0, *ASK),
        (2, 0, *YES),
        (3, 0, "assistant", ""),
        (None, 0, "<sep>", "x"),
    ]
    assert collect_sorted_rows(
        conversation_digests(make_turns_df(spark, rows), tokenizer)
    ) == [
        expected_digests(1, [ASK, *[("assistant", control)] * 2, ("", ""), NO]),
        expected_digests(2, [YES, ASK]),
        expected_digests(3, [("assistant", "")]),
        expected_digests(None, [("<sep>", "x")]),
    ]
    assert conversation_digests(make_turns_df(spark, []), tokenizer).count() == 0


def test_stored_conversations_round_trip(spark, medium_data, tokenizer):
    rows = sorted(
        read_stored_rows(
            medium_data, "conversations", "conv_id", "turn", "role", "text"
        )
    )
    expected = [
        expected_digests(n, [row[2:] for row in group])
        for n, group in groupby(rows, lambda r: r[0])
    ]
    turns = read_corpus(spark, medium_data, "conversations")
    assert collect_sorted_rows(conversation_digests(turns, tokenizer)) == expected
