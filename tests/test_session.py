from unittest import mock

import pytest

from lakewright import Table, scratch
from lakewright.operators.cdc import ChangeFeed
from lakewright.session import run_concurrently, temporary_settings
from lakewright.streaming.cdc import HistoryTable

MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def test_overlapping_temporary_settings_restore_session_config(spark):
    first, second = (
        temporary_settings(spark, {MIN_PARTITIONS_KEY: value}) for value in (1, 2)
    )
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    with temporary_settings(spark, {MIN_PARTITIONS_KEY: 3}, override=False):
        assert spark.conf.get(MIN_PARTITIONS_KEY) == "2"
    second.__exit__(None, None, None)
    assert spark.conf.get(MIN_PARTITIONS_KEY, None) is None


def test_concurrent_jobs_preserve_result_order_and_all_finish_before_raising(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(1 / n), [0, 1, 2])
    assert sorted(results) == [0.5, 1]


@pytest.fixture
def shared(spark, tmp_path):
    """The test's folder, standing in for ``spark.checkpoint.dir``, which is fixed at start-up."""
    original_get = type(spark.conf).get

    def mock_get(conf, key, *default):
        return (
            str(tmp_path)
            if key == "spark.checkpoint.dir"
            else original_get(conf, key, *default)
        )

    with mock.patch.object(type(spark.conf), "get", mock_get):
        yield tmp_path


def test_scratch_files_are_written_to_checkpoint_dir(spark, shared):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(path.startswith(shared.as_uri()) for path in files)


def test_step_cleans_up_scratch_data_unless_retained(spark, shared):
    with scratch.step():
        with scratch.step() as inner_step:
            materialized_dfs = run_concurrently(
                spark, lambda n: scratch.materialize(spark.range(n)), [1, 2]
            )
            retained_df = inner_step.keep(materialized_dfs[1])
        assert (retained_df.count(), len(list(shared.iterdir()))) == (2, 1)
    assert not list(shared.iterdir())


def test_stream_cleans_up_scratch_data_for_all_micro_batches(spark, lake, shared):
    changes_df = spark.range(0, 3, 1, 3).selectExpr(
        "1 AS key", "id AS seq", "id AS value"
    )
    Table(lake, "changes").append(changes_df)
    history_table = HistoryTable(
        lake, "history", ChangeFeed(["key"], "seq", ["value"], "false")
    )
    history_table.catch_up(lake.read_stream("changes", maxFilesPerTrigger=1))
    assert history_table.read().count() == 3 and not list(shared.iterdir())


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(session)
