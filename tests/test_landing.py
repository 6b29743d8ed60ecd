"""Tests for reading landing folders. The malformed files are synthetic."""

import json
from datetime import timedelta

import pytest

from tests.support import at_minute, table, collect_sorted_rows
from wavewarden.session import overriding
from wavewarden.sources import archives, landing
from wavewarden.sources.archives import list_files, unpack_archive

HEADER = "timestamp,value\n"
T0 = "2025-03-01 00:00:00"
T5 = "2025-03-01 00:05:00"
SINGLE_ROW_CSV = f"{HEADER}{T0},1"


def make_archive_df(spark, files: dict[str, str]):
    return table(spark, "series_files", list(files.items()))


def make_landing_folder(spark, tmp_path, files: dict[str, str]) -> str:
    return unpack_archive(
        make_archive_df(spark, files), str(tmp_path / "landing zone+1")
    )


def test_invalid_field_becomes_null_and_rest_of_row_is_preserved(spark, tmp_path):
    expected_by_line = {
        f"{T0},1.5e2": (at_minute(0), 150.0),
        f'"{T5}","-.5",extra': (at_minute(5), -0.5),
        f"{T5}.25,NaN": (at_minute(5) + timedelta(seconds=0.25), None),
        "2025-03-01 00:10:00": (at_minute(10), None),
        "2025-03-01 00:15:00,1f": (at_minute(15), None),
        "2025-03-01 00:20:00,1e999": (at_minute(20), None),
        "2025-02-30 00:00:00,2": (None, 2.0),
        "2025-03-01,3": (None, 3.0),
        ",4": (None, 4.0),
        "timestamp,value": (None, None),
    }
    files = {"plant/a.csv": "\r\n".join([HEADER.strip(), "", *expected_by_line])}
    folder_df = landing.read_series_files(
        spark, make_landing_folder(spark, tmp_path, files)
    )
    assert collect_sorted_rows(folder_df, "ts", "value") == list(
        expected_by_line.values()
    )
    assert collect_sorted_rows(
        landing.parse_series_files(make_archive_df(spark, files))
    ) == collect_sorted_rows(folder_df)


def test_folder_and_archive_readers_split_lines_identically(spark, tmp_path):
    files = {
        "plant/no header.csv": f"\n{T0},1\n{T5},2\n",
        "plant/blanks.csv": f"{HEADER}  \n\r\n",
        "plant/lone CR.csv": f"{HEADER}{T0},3,\r{T5},4\n",
    }
    folder_df = landing.read_series_files(
        spark, make_landing_folder(spark, tmp_path, files)
    )
    assert collect_sorted_rows(folder_df, "series_name", "ts", "value") == [
        ("blanks", None, None),
        ("lone CR", at_minute(0), 3),
        ("no header", at_minute(0), 1),
        ("no header", at_minute(5), 2),
    ]
    assert collect_sorted_rows(
        landing.parse_series_files(make_archive_df(spark, files))
    ) == collect_sorted_rows(folder_df)


def test_only_header_is_skipped_when_file_spans_partitions(spark, tmp_path):
    folder = make_landing_folder(
        spark, tmp_path, {"plant/a.csv": "".join(f"{T0},{n}\n" for n in range(900))}
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    }
    with overriding(spark, small_split_conf):
        values = collect_sorted_rows(landing.read_series_files(spark, folder), "value")
    assert values == [(n,) for n in range(1, 900)]


def test_parses_all_intervals_from_150_mb_label_document(spark, tmp_path):
    intervals_json = json.dumps([[T0, T5, "a lengthy remark, " * 50]] * 400)
    with open(tmp_path / "all.json", "w") as label_file:
        for i in range(400):
            label_file.write(f'{"," if i else "{"}"plant/{i}.csv": {intervals_json}')
        label_file.write("}")
    entries_df = landing.parse_label_entries(
        landing.read_label_documents(spark, str(tmp_path))
    )
    assert collect_sorted_rows(entries_df.groupBy("problem").count()) == [
        (None, 160_000)
    ]


def test_folder_is_listed_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "_ENTRIES_PER_BATCH", 3)
    files = {f"plant/{'deep/' * (n % 3)}{n}.csv": "x" * n for n in range(10)}
    listing_df = list_files(spark, make_landing_folder(spark, tmp_path, files))
    assert collect_sorted_rows(listing_df) == sorted(
        (path, len(content)) for path, content in files.items()
    )


def test_reads_only_series_paths_and_preserves_names(spark, tmp_path):
    names = [
        ".dot",
        "_metadata",
        "_x=1",
        "a b+c%20d",
        "a:b",
        "a[1]*",
        "in.csv_x",
        "k=v",
        "温度",
    ]
    files = {f"plant/{name}.csv": SINGLE_ROW_CSV for name in names}
    files |= {
        "_hid/a.csv": SINGLE_ROW_CSV,
        "plant/empty.csv": "",
        "plant/bare.csv": HEADER,
    }
    ignored_paths = [
        "top.csv",
        "plant/old/a.csv",
        "plant/a.CSV",
        "plant/a.csv.bak",
        "plant/d.csv/a.csv",
    ]
    folder = make_landing_folder(
        spark, tmp_path, files | dict.fromkeys(ignored_paths, SINGLE_ROW_CSV)
    )

    actual = collect_sorted_rows(
        landing.read_series_files(spark, folder), "category", "series_name"
    )
    assert actual == [("_hid", "a"), *[("plant", name) for name in names]]
    assert landing.read_series_files(spark, folder, ["_hid"]).count() == 1
    catalog_df = landing.build_file_catalog(list_files(spark, folder))
    assert collect_sorted_rows(catalog_df, "file_path") == [
        (path,) for path in sorted(files)
    ]


def test_flattens_label_documents_and_reports_parse_errors(spark, tmp_path):
    intervals_by_path = {
        "plant/a.csv": [[T0, f"{T5}.000000"], [T5, T0, {"by": 1}], [T0], [None, T5], 7],
        "plant/quiet.csv": [],
        "a.csv": [[T0, T5]],
    }
    valid_json = json.dumps(intervals_by_path, indent=2)
    malformed_files = {
        "cut.json": valid_json[:-9],
        "empty.json": "",
        "list.json": "[]",
        "tail.json": valid_json + "x",
    }
    malformed_files |= {"two.json": f"{valid_json},{{}}] x"}
    folder = make_landing_folder(
        spark,
        tmp_path,
        {"in/good at 9:30.json": valid_json, "none": "{}"} | malformed_files,
    )
    entries_df = landing.parse_label_entries(
        landing.read_label_documents(spark, folder)
    )

    assert collect_sorted_rows(landing.label_windows(entries_df)) == [
        ("plant", "a", at_minute(0), at_minute(5)),
        ("plant", "a", at_minute(5), at_minute(0)),
    ]
    assert collect_sorted_rows(
        landing.label_problems(entries_df), "problem", "file_path"
    ) == [
        *[("bad_bounds", "in/good at 9:30.json")] * 3,
        ("not_a_series_path", "in/good at 9:30.json"),
        *[("unreadable_document", path) for path in malformed_files],
    ]


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="outside the folder"):
        make_landing_folder(spark, tmp_path, {"../escaped.csv": SINGLE_ROW_CSV})
    assert not (tmp_path / "escaped.csv").exists()
