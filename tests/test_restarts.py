import math

import pytest

from tests.support import assert_results_equal, series, table
from wavewarden.operators.messages import sliding_stats
from wavewarden.plans.publishing import replay_readings
from wavewarden.sources.topics import FolderTopic
from wavewarden.streaming.windows import create_window_stats_table


@pytest.mark.parametrize("per_state", [1, 6])
def test_replay_restarts_from_state_snapshots(spark, tmp_path, per_state):
    rows = series("a", range(60)) + series("b", [1, math.nan, 2], every=133)
    readings_df = table(spark, "readings", rows + series("flat", [0.1] * 40, every=7))
    stats_table = create_window_stats_table(spark, str(tmp_path / "windows"))
    topic = FolderTopic(str(tmp_path / "topic"))
    checkpoint_dir = tmp_path / "checkpoint"
    replay_readings(
        readings_df,
        topic,
        stats_table.write,
        str(checkpoint_dir),
        2,
        None,
        windows_per_state=per_state,
    )
    assert_results_equal(stats_table.read(), sliding_stats(readings_df))
    assert list(checkpoint_dir.rglob("*.zip")) and not list(
        checkpoint_dir.rglob("*.changelog")
    )
