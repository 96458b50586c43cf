"""Tests for checkpoint directory selection. Sessions are mocked as tests can't start a cluster."""

from unittest.mock import Mock

import pytest

from draftlake.plans.workspace import SHARED_FOLDER_SETTING, get_shared_folder


def session(master, conf):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(conf=conf, sparkContext=spark_context)


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"})
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_raises_on_cluster_without_shared_dir():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session("yarn", {}))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_folder(session("local[2]", {})).startswith(str(tmp_path))
