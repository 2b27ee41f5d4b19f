"""Tests for scratch path resolution."""

from unittest.mock import Mock

import pytest

from fieldmetrics.session import new_scratch_path


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_use_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert new_scratch_path(spark, "run").startswith("hdfs:///shared/run_")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
    assert new_scratch_path(spark, "run") != new_scratch_path(spark, "run")


def test_only_local_session_falls_back_to_temp_dir():
    assert "fieldmetrics-" in new_scratch_path(
        make_mock_session("local[2]", None), "run"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session("yarn", None), "run")
