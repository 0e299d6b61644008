from unittest.mock import Mock

import pytest

from lastro.runtime import (
    CHECKPOINT_SETTING,
    LISTING_TASKS_SETTING,
    batched_listing,
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
)


def mock_cluster_session(settings: dict) -> Mock:
    return Mock(
        conf=settings, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_cluster_scratch_path_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session, "work").startswith("hdfs:///shared/work-")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_cluster_session({}))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_batched_listing_preserves_session_config(spark):
    session = spark.newSession()
    with batched_listing(session):
        assert session.conf.get(LISTING_TASKS_SETTING) == str(
            spark.sparkContext.defaultParallelism
        )
    assert session.conf.get(LISTING_TASKS_SETTING, None) is None
    session.conf.set(LISTING_TASKS_SETTING, "77")
    with batched_listing(session):
        assert session.conf.get(LISTING_TASKS_SETTING) == "77"
