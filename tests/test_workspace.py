from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from roadtoll import workspace


class FakeSparkContext:
    def __init__(self, master: str):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder: str):
        self.folder = folder


def session(master: str, conf: dict):
    return SimpleNamespace(sparkContext=FakeSparkContext(master), conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.get_shared_folder(spark) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session(master, {}))


def test_local_session_does_not_require_checkpoint_dir():
    assert Path(workspace.get_shared_folder(session("local[2]", {}))).is_dir()


def test_remove_scratch_deletes_only_scratch_tables(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_scratch_paths", [])
    output_dir = workspace.resolve_output_folder(spark, None)
    spark.range(3).write.parquet(output_dir)
    staged_file = workspace.stage(spark.range(3)).inputFiles()[0]
    workspace.remove_scratch(spark)
    assert not Path(urlparse(staged_file).path).exists()
    assert spark.read.parquet(output_dir).count() == 3


def test_remove_scratch_can_be_limited_to_recorded_tables(spark, tmp_path):
    earlier_df = workspace.stage(spark.range(3))
    with workspace.recording_scratch() as paths:
        recorded_file = workspace.stage(spark.range(3)).inputFiles()[0]
    later_df = workspace.stage(spark.range(3))
    workspace.remove_scratch(spark, only=[*paths, str(tmp_path)])
    assert not Path(urlparse(recorded_file).path).exists()
    assert earlier_df.count() == later_df.count() == 3 and tmp_path.exists()
