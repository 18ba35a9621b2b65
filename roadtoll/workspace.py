"""Manage the shared folder used for intermediate results and default job outputs.

Reused results are materialized there rather than cached in executor memory, so an executor
failure cannot lose them or cause them to be recomputed with different values.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roadtoll import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scratch_paths: list[str] = []
_scratch_path_trackers: ContextVar[tuple[list[str], ...]] = ContextVar(
    "recordings", default=()
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, because only there do all tasks see the same
    temporary folder. That folder is removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and not filesystem.is_subpath(spark, current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir or _create_local_folder(sc.master))
        return sc.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="roadtoll-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, registered for cleanup by ``remove_scratch``."""
    path = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    for paths in (_scratch_paths, *_scratch_path_trackers.get()):
        paths.append(path)
    return path


@contextmanager
def recording_scratch() -> Iterator[list[str]]:
    """Track the scratch paths this thread allocates within the block, to allow early cleanup."""
    paths: list[str] = []
    token = _scratch_path_trackers.set((*_scratch_path_trackers.get(), paths))
    try:
        yield paths
    finally:
        _scratch_path_trackers.reset(token)


def remove_scratch(spark: SparkSession, only: Collection[str] | None = None) -> None:
    """Delete this process's scratch data, invalidating any DataFrames that read from it.

    ``only`` restricts deletion to the given paths. Paths that this process has not registered as
    scratch paths are ignored.
    """
    for path in [path for path in _scratch_paths if only is None or path in only]:
        _scratch_paths.remove(path)
        fs, hadoop_path = filesystem.resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions and row order.

    This is the cheaper way to materialize aggregates. For row-level data prefer ``stage``.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, so that later scans read only the data they need."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
