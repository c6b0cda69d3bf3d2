from unittest import mock

import pytest

from starmart import StarmartError, runtime


def session(master, conf_value=None):
    spark = mock.Mock()
    spark.conf.get.return_value = conf_value
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared")
    assert runtime.new_scratch_path(spark, "job").startswith(
        "hdfs:///shared/starmart/job-"
    )
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(StarmartError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session("yarn"))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert runtime.get_shared_folder(session("local[2]")).startswith(str(tmp_path))


def test_get_bytes_setting_parses_size_units():
    for value, n_bytes in {"7": 7, "7b": 7, "64m": 64 << 20, "1GB": 1 << 30}.items():
        assert (
            runtime.get_bytes_setting(session("local", value), "size", "1k") == n_bytes
        )
    with pytest.raises(StarmartError, match="not 'much'"):
        runtime.get_bytes_setting(session("local", "much"), "size", "1k")


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        jobs = [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        runtime.run_concurrently(spark, jobs)
    assert results == [3]
