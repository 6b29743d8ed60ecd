"""Profiling queries for readings and their labels."""

from pyspark.sql import DataFrame, SparkSession

from wavewarden.operators import labels, profile, quality, readings
from wavewarden.plans import ingest
from wavewarden.queries.inputs import load_readings_and_labels
from wavewarden.scratch import new_scratch_path
from wavewarden.sources.tables import read_table


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' length, time range, sampling interval and value range; save as CSV."""
    output_path = new_scratch_path(spark, "report")
    return ingest.save_profile(read_table(spark, data_dir, "readings"), output_path)


def approx_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' length, distinct timestamp count and approximate sampling interval."""
    return profile.approx_series_profile(read_table(spark, data_dir, "readings"))


def sampling_rate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series by sampling interval."""
    return profile.count_series_by_sampling_interval(
        read_table(spark, data_dir, "readings")
    )


def corpus_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset size and the range of series lengths and durations."""
    return profile.summarize_dataset(read_table(spark, data_dir, "readings"))


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since the previous reading to reveal outages and stuck clocks."""
    return profile.sampling_gaps(read_table(spark, data_dir, "readings"))


def sampling_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all series in each category have the same sampling interval."""
    return profile.check_sampling_consistency(read_table(spark, data_dir, "readings"))


def select_steady_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's size and whether it is consistently sampled every five minutes."""
    output_path = new_scratch_path(spark, "selection")
    return ingest.export_training_categories(
        *load_readings_and_labels(spark, data_dir), output_path
    )


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by series and timestamp."""
    return readings.dedupe_readings(read_table(spark, data_dir, "readings"))


def chronological_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all series in timestamp order and assign global sequence numbers."""
    return readings.chronological_merge(read_table(spark, data_dir, "readings"))


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three readings, ordered by series and timestamp."""
    return readings.preview_readings(read_table(spark, data_dir, "readings"))


def reading_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the readings and labels."""
    return quality.quality_checks(*load_readings_and_labels(spark, data_dir))


def label_windows_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label windows per category and overall."""
    return labels.label_windows_per_category(
        read_table(spark, data_dir, "label_windows")
    )


def tag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, flagging those that fall within a label window for their series."""
    return labels.tag_anomalies(*load_readings_and_labels(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and anomalous points per category and overall."""
    return labels.label_balance(tag_anomalies(spark, data_dir))


def representative_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of the longest series in each category, in timestamp order."""
    return readings.get_series_readings(read_table(spark, data_dir, "readings"))


def representative_label_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label windows of the longest series in each category."""
    readings_df, label_windows_df = load_readings_and_labels(spark, data_dir)
    return readings.select_series(
        label_windows_df, readings.select_representative_series(readings_df)
    )
