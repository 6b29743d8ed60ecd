from tests.support import assert_results_equal, measured, series, table
from wavewarden.operators.features import SeriesFeatures
from wavewarden.operators.ordering import SEGMENT_ROWS_SETTING
from wavewarden.session import overriding


def test_long_series_does_not_force_materialization_of_short_series(spark):
    short_series_rows = [
        row for n in range(100) for row in series(f"short{n}", range(n, n + 30))
    ]
    readings_df = table(
        spark,
        "readings",
        short_series_rows + series("long", [n * n % 97 for n in range(400)]),
    )
    with overriding(spark, {SEGMENT_ROWS_SETTING: "2"}), measured(spark) as stages:
        scaled_features = SeriesFeatures(readings_df).scaled().toArrow()
    assert 0 < sum(stage.outputRecords() for stage in stages) <= 2 * 400
    assert_results_equal(scaled_features, SeriesFeatures(readings_df).scaled(), 0, 0)
