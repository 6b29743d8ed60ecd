"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import hashlib
import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key doc_rank bytes fingerprint root failed_bits n_words kept lost hashes item "
    "held_out folder part reach tie copy batch"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a `(doc_id, text)` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering null and empty texts, null and duplicate IDs, and a duplicate row."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t"),
        (None, random_text(904, 40)),
        (None, None),
        *[(905, random_text(905, 40))] * 2,
        (906, random_text(906, 40)),
        (906, random_text(907, 40)),
    ]


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(data_dir: str, sql: str):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).to_arrow_table()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
