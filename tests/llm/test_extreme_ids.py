"""IDs are often hashes, so every job must preserve all 64 bits, even in a column with nulls."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadtoll.llm import jobs
from tests.llm.corpus import read_rows

ID_COLUMNS = {"documents": "doc_id", "labels": "doc_id", "pages": "page_id"}


def extreme(number: int) -> int | None:
    if number == 7:
        return None
    return 2**63 - number if number % 2 else number - 2**63


@pytest.fixture(scope="module")
def extreme_dir(tiny_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("extreme")
    for name, id_col in ID_COLUMNS.items():
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        ids = pa.array(map(extreme, table[id_col].to_pylist()), pa.int64())
        table = table.set_column(table.schema.get_field_index(id_col), id_col, ids)
        pq.write_table(table, output_dir / f"{name}.parquet")
    shutil.copyfile(f"{tiny_dir}/benchmark.parquet", output_dir / "benchmark.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", jobs.JOBS)
def test_job_preserves_64_bit_ids_without_loss_or_duplication(spark, extreme_dir, name):
    result_df = jobs.JOBS[name](spark, extreme_dir)
    if name == "pack_documents":
        result_df = result_df.filter("start = 0")
    table = "pages" if name == "archive_pages" else "documents"
    ids_df = result_df.select(ID_COLUMNS[table])
    assert ids_df.dtypes == [(ID_COLUMNS[table], "bigint")]
    expected = read_rows(extreme_dir, table, ID_COLUMNS[table])
    assert Counter(map(tuple, ids_df.collect())) == Counter(map(tuple, expected))
