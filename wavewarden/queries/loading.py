"""Queries and ingestion jobs for files in the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from wavewarden.operators import profile
from wavewarden.plans import ingest
from wavewarden.queries.inputs import unpack_landing_folder, get_scratch_database
from wavewarden.scratch import new_scratch_path
from wavewarden.sources import landing
from wavewarden.sources.stored import StoredTable
from wavewarden.sources.tables import SCHEMAS, read_table


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series files in the landing folder with their categories."""
    return landing.build_file_catalog(read_table(spark, data_dir, "series_files"))


def files_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series files per category and in total."""
    return landing.count_files_per_category(file_catalog(spark, data_dir))


def read_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all series files into a single long-format DataFrame."""
    return landing.read_series_files(
        spark, unpack_landing_folder(spark, data_dir, "series_files")
    )


def read_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid label windows from all label files."""
    label_dir = unpack_landing_folder(spark, data_dir, "label_files")
    return ingest.load_label_windows(
        spark, label_dir, new_scratch_path(spark, "report")
    )


def label_file_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed label files and invalid label windows so they can be corrected."""
    entries = landing.parse_label_entries(read_table(spark, data_dir, "label_files"))
    return landing.label_problems(entries)


def ingest_series_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing folder and return the saved readings with their anomaly labels."""
    return ingest.ingest_series_folder(
        spark,
        unpack_landing_folder(spark, data_dir, "series_files"),
        unpack_landing_folder(spark, data_dir, "label_files"),
        new_scratch_path(spark, "ingested"),
    )


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the readings as a catalog table and return counts and time ranges per category."""
    table_name = f"{get_scratch_database(spark)}.readings"
    table = StoredTable(
        spark, new_scratch_path(spark, "readings"), SCHEMAS["readings"], name=table_name
    )
    table.replace(read_table(spark, data_dir, "readings"))
    return profile.summarize_categories(spark.table(table_name))


def merge_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert series files into the stored readings and return each row with its merge outcome."""
    store = ingest.ReadingStore(spark, new_scratch_path(spark, "store"))
    store.load(read_table(spark, data_dir, "readings"))
    batch_name = "series_files"
    store.merge(
        landing.parse_series_files(read_table(spark, data_dir, batch_name)), batch_name
    )
    return store.outcomes(batch_name)
