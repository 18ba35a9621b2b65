"""Check that streams and upserts give the same results regardless of batching or restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadtoll import filesystem
from roadtoll.plans import revisions, revisions_sql
from roadtoll.sources.schemas import TABLES
from roadtoll.streaming import messages, messages_sql, totals, totals_sql
from tests.support import assert_matches_sql, assert_same_rows


class IncrementalSource:
    """A data folder that receives one table incrementally, as four files in random row order."""

    def __init__(self, source_dir: str, table: str, folder: Path):
        self.data_dir = str(folder)
        self._inbox = folder / f"{table}.parquet"
        self._inbox.mkdir(parents=True)
        for name in TABLES.keys() - {table}:
            shutil.copyfile(
                Path(source_dir, f"{name}.parquet"), folder / f"{name}.parquet"
            )
        rows = pq.read_table(Path(source_dir, f"{table}.parquet"))
        permutation = np.random.default_rng(1).permutation(len(rows))
        self._waiting = [
            rows.take(indices) for indices in np.array_split(permutation, 4)
        ]

    def deliver(self, num_files: int) -> None:
        for _ in range(num_files):
            pq.write_table(
                self._waiting.pop(), self._inbox / f"part-{len(self._waiting)}.parquet"
            )


def fail_at_next_marker(monkeypatch, after_writing: bool) -> None:
    original_touch = filesystem.touch

    def failing_touch(spark, path):
        if after_writing:
            original_touch(spark, path)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(filesystem, "touch", failing_touch)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            messages.stream_clean_accidents,
            "accident_revision",
            messages_sql.STREAM_CLEAN_ACCIDENTS,
        ),
        (totals.stream_death_grid, "accident", totals_sql.STREAM_DEATH_GRID),
        (
            totals.stream_unprotected_ratio,
            "person",
            totals_sql.STREAM_UNPROTECTED_RATIO,
        ),
        (
            totals.stream_revised_toll,
            "accident_revision",
            totals_sql.STREAM_REVISED_TOLL,
        ),
    ],
    ids=["cleaning", "death grid", "head counts", "toll"],
)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job, table, sql
):
    source = IncrementalSource(awkward_dir, table, tmp_path / "data")

    def run():
        return job(spark, source.data_dir, str(tmp_path / "out"), files_per_batch=1)

    source.deliver(1)
    assert_matches_sql(run(), sql, source.data_dir)

    source.deliver(3)
    for after_writing in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            fail_at_next_marker(patch, after_writing)
            run()
    assert_matches_sql(run(), sql, awkward_dir)
    assert_matches_sql(run(), sql, awkward_dir)


def test_stream_restores_session_config(spark, tiny_dir):
    original_conf = spark.conf.getAll
    totals.stream_unprotected_ratio(spark, tiny_dir)
    assert spark.conf.getAll == original_conf


def test_revision_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    shutil.copyfile(
        Path(awkward_dir, "accident.parquet"), tmp_path / "accident.parquet"
    )
    sorted_revisions = pq.read_table(
        Path(awkward_dir, "accident_revision.parquet")
    ).sort_by("revised_at")
    older = sorted_revisions[:130]
    newer = sorted_revisions[130:]
    for batch in (newer, older, older):
        pq.write_table(batch, tmp_path / "accident_revision.parquet")
        result = revisions.upsert_accident_revisions(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_matches_sql(result, revisions_sql.UPSERT_ACCIDENT_REVISIONS, awkward_dir)
    assert len(list(tmp_path.glob("out/current_accidents/batch=[0-9]*"))) == 2
