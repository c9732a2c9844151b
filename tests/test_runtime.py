import subprocess
import sys
from pathlib import Path
from unittest import mock

import pytest

import eyescreen
from eyescreen import runtime

# Runs in a subprocess because task retries must be enabled at session startup.
FLAKY_JOB_SCRIPT = """
import os, sys
sys.path.insert(0, sys.argv[1])
from pyspark import TaskContext
from eyescreen.plans.photos import fit_embedding_scaler
from eyescreen.runtime import build_session

class MeanColour:
    width, batch_size, block = 3, 8, 32

    def __init__(self, dies):
        self.dies = dies

    def __call__(self, tensors):
        if self.dies and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return tensors.mean(axis=(1, 2))

spark = build_session("flaky", "local[2,2]")
steady, flaky = (
    sorted(fit_embedding_scaler(spark, sys.argv[2], network=MeanColour(dies)).collect()) for dies in (False, True)
)
assert len(steady) == 3 and flaky == steady
"""


def test_job_recovers_from_worker_crashes_without_package_installed(
    small_dir, tmp_path
):
    command = [
        sys.executable,
        "-c",
        FLAKY_JOB_SCRIPT,
        str(Path(eyescreen.__file__).parents[1]),
        small_dir,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "Lost task" in result.stderr


def test_materialize_checkpoints_to_shared_folder(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "source"))
    materialized_df = runtime.materialize(spark.read.parquet(str(tmp_path / "source")))
    for file in tmp_path.glob("source/*.parquet"):
        file.write_bytes(b"")
    assert sorted(row.id for row in materialized_df.collect()) == list(range(100))
    assert runtime.shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    spark = mock.Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.scratch_path(spark, "anything")


def test_oversized_model_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="too large to broadcast"):
        runtime.broadcast_model(spark, bytes(2000))
