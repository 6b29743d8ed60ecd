"""Tests that batch jobs write the expected output and are safe to rerun."""

import csv
from datetime import date

import pytest

from tests.support import at_minute, series, table, collect_sorted_rows
from wavewarden.operators.labels import tag_anomalies
from wavewarden.operators.timeline import summarize_splits
from wavewarden.plans import ingest
from wavewarden.sources.stored import StoredTable

TODAY = date(2025, 4, 1)


@pytest.fixture
def no_labels(spark):
    return table(spark, "label_windows", [])


@pytest.fixture
def landing(tmp_path):
    files = {
        'series/plant/ a, "b" .csv': "timestamp,value\n2025-03-01 00:00:00,1\n,2\n",
        "series/road/c.csv": "timestamp,value\n2025-03-01 00:00:00,3\n",
        "labels/one.json": '{"road/c.csv": [["2025-03-01 00:00:00", "2025-03-01 01:00:00"]]}',
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content)
    return str(tmp_path / "series"), str(tmp_path / "labels")


def test_rerunning_ingest_overwrites_all_outputs(spark, landing, tmp_path):
    output_dir = tmp_path / "out"
    points_df = ingest.ingest_series_folder(spark, *landing, str(output_dir), ["road"])
    assert collect_sorted_rows(points_df) == [("road", "c", at_minute(0), 3, 1)]
    assert spark.read.parquet(f"{output_dir}/labels").count() == 1

    points_df = ingest.ingest_series_folder(spark, *landing, str(output_dir), ["plant"])
    assert collect_sorted_rows(points_df, "value") == [(1,), (2,)]
    assert spark.read.parquet(f"{output_dir}/labels").count() == 0
    profile_rows = [
        (row["series_name"], row["n_points"])
        for part_file in output_dir.glob("profile/*.csv")
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert profile_rows == [(' a, "b" ', "2")]


def test_merge_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    store = ingest.ReadingStore(spark, str(tmp_path))
    store.load(table(spark, "readings", series("a", [1, 2, float("nan"), 4])))
    updates_df = table(
        spark, "readings", series("a", [1, 20, 30]) + series("b", [9]) * 2
    )

    def truncate_partition_and_fail(self, df):
        df.limit(0).drop("day").write.mode("overwrite").parquet(
            f"{self.path}/day=2025-03-01"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace_partitions", truncate_partition_and_fail)
        store.merge(updates_df, "monday")
    store.merge(updates_df, "monday")

    expected = [
        (1, "kept"),
        (4, "kept"),
        (9, "inserted"),
        (20, "updated"),
        (30, "updated"),
    ]
    assert collect_sorted_rows(store.outcomes("monday"), "value", "outcome") == expected
    store.merge(updates_df, "tuesday")
    expected_unchanged = [(value, "kept") for value, _ in expected]
    assert (
        collect_sorted_rows(store.outcomes("tuesday"), "value", "outcome")
        == expected_unchanged
    )
