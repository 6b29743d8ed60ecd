"""End-to-end tests that run each pipeline stage on the previous stage's output."""

import corpus_pipeline
from tests.llm.support import documents, edge_case_rows, random_text, sha256
from tests.support import table, collect_sorted_rows
from wavewarden.llm.corpus import stage_to_scratch

FOOTER = "Subscribe to our newsletter today"
ITEM = random_text(50, 15)


def save_tables(spark, data_dir, rows: list[tuple]):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    items = table(spark, "item_id long, text string", [(0, ITEM)])
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_expected_content(spark, tmp_path):
    rows = [(n, f"{random_text(n, 60)}\n{FOOTER}") for n in (1, 2, 3)]
    rows += [
        (4, random_text(1, 60)),
        (5, f"{random_text(5, 60)} {ITEM}"),
        (6, f"{'spam ' * 50}\n{FOOTER}"),
    ]
    docs = source = save_tables(spark, tmp_path, rows + edge_case_rows())
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == source.dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        docs = stage_to_scratch(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )

    assert ids_by_stage == [
        *[[1, 2, 3, 4, 5, 905, 905, 906, 906, None]] * 2,
        [1, 2, 3, 5, 905, 906, 906, None],
        *[[1, 2, 3, 905, 906, 906, None]] * 2,
    ]
    expected = [
        (1, sha256(random_text(1, 60))),
        (2, sha256(random_text(2, 60))),
        (3, sha256(rows[2][1])),
    ]
    assert (
        collect_sorted_rows(docs.filter("doc_id < 9"), "doc_id", "decoded_sha256")
        == expected
    )


def test_output_is_empty_when_all_documents_are_filtered(spark, tmp_path):
    save_tables(spark, tmp_path, [(1, None)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
