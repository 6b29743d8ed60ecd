"""Tests for line deduplication and the incremental line index."""

import re

import pytest

from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import table, collect_sorted_rows
from wavewarden.llm import line_dedup
from wavewarden.llm.line_dedup import LineIndex, dedupe_lines
from wavewarden.session import overriding
from wavewarden.sources.files import AtomicFile

COMMON = "Twenty code points é"
TWICE = "A line in only two documents"
SHORT = "é" * 19


def texts(cleaned) -> list[tuple]:
    return collect_sorted_rows(
        cleaned.select("row.doc_id", "row.text", "n_lines", "n_dropped")
    )


def test_removes_common_lines(spark):
    rows = [
        (1, f"{COMMON}\nown\n\t{COMMON.lower()}\r\n{SHORT}\n"),
        *[(2, f"{TWICE}\n{TWICE}\n{SHORT}\n{COMMON}")] * 2,
        (3, COMMON),
        (4, f"{SHORT}\n{TWICE}\n{COMMON.upper()}"),
        (5, f"{COMMON}\n{COMMON}"),
        (5, f"also five\n{COMMON}"),
        (6, None),
        (7, ""),
        (None, f"no id\n{COMMON}"),
    ]
    assert texts(dedupe_lines(documents(spark, rows))) == [
        (1, f"own\n{SHORT}\n", 5, 2),
        *[(2, f"{TWICE}\n{TWICE}\n{SHORT}", 4, 1)] * 2,
        (3, "", 1, 1),
        (*rows[4], 3, 0),
        (*rows[5], 2, 0),
        (*rows[6], 2, 0),
        (6, None, 1, 0),
        (7, "", 1, 0),
        (None, "no id", 2, 1),
    ]


def test_handles_long_texts_and_preserves_all_columns(spark):
    long_text = "\n".join(f"this is line number {n}" for n in range(50_000))
    docs = documents(spark, [*edge_case_rows(), *[(n, long_text) for n in range(3)]])
    expected = documents(spark, [*edge_case_rows(), (0, ""), (1, ""), (2, long_text)])
    assert collect_sorted_rows(
        dedupe_lines(docs, batches=1).select("row.*")
    ) == collect_sorted_rows(expected)


def test_index_compacts_levels_and_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch, capsys
):
    index_dir = str(tmp_path / "line index")
    rows = [(n, f"{random_text(n, 9)}\n{COMMON}") for n in (3, 9, 1)]
    for day, expected_runs in enumerate(([1], [0, 1], [1, 1])):
        batch_df = documents(spark, [rows[day]])
        if day == 1:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(AtomicFile, "write_json", lambda *_: 1 / 0)
                LineIndex(spark, index_dir, fan_in=2).add("day 1", batch_df)
        index = LineIndex(spark, index_dir, fan_in=2)
        index.add(f"day {day}", batch_df)
        assert index.runs_per_level == expected_runs
    index.add("day 2", batch_df)

    assert index.runs_per_level == [1, 1]
    dropped = [(row[0], row[3]) for row in texts(index.clean(documents(spark, rows)))]
    assert dropped == [(1, 1), (3, 1), (9, 0)]
    assert not [
        entry for entry in spark.catalog.listTables() if entry.name.startswith("run_")
    ]

    with overriding(spark, line_dedup._SORTED_SCAN_CONF):
        index.unseen(table(spark, "line_hash binary", [(b"a",), (b"b",)])).explain()
    plan_nodes = re.findall(r"SortMergeJoin|Exchange|Sort \[", capsys.readouterr().out)
    assert plan_nodes == ["SortMergeJoin", "SortMergeJoin", "Sort [", "Exchange"]


def test_empty_input_and_empty_index(spark, tmp_path):
    assert dedupe_lines(documents(spark, [])).count() == 0
    assert (
        LineIndex(spark, str(tmp_path)).clean(documents(spark, [(1, COMMON)])).count()
        == 1
    )
