import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from roadtoll.llm import jobs, warc, warc_format
from roadtoll.llm.warc import read_archives, resolve_revisits, write_archives
from roadtoll.operators.small_tables import create_literal_df
from tests.llm.corpus import read_rows, with_conflicting_columns
from tests.support import assert_same_rows

# Synthetic pages, including a payload and a URL that mimic WARC syntax.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
PAGES = [
    (10, "http://a.example/", "shared page"),
    (9, "http://b.example/", "shared page"),
    (9, "http://b.example/", "shared page"),
    (None, "http://0.example/", "shared page"),
    (2, "http://c.example/\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (3, None, WARC_LIKE_PAYLOAD),
    (4, "http://d.example/é", None),
    (5, "http://e.example/", ""),
    (6, "http://f.example/", "own"),
    (6, "http://f.example/", "own"),
]


def make_pages_df(spark, rows=PAGES):
    pages = create_literal_df(spark, rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages, "payload", "size", "original")


@pytest.fixture(scope="module")
def archive_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "archives"
    write_archives(make_pages_df(spark), str(output_dir), records_per_file=2)
    return output_dir


def test_resolve_revisits_restores_payloads(spark, archive_dir, as_if_large):
    records = resolve_revisits(read_archives(spark, str(archive_dir))).collect()
    assert_same_rows(
        [
            (row.page_id, row.record_type, row.refers_to, row.payload.decode())
            for row in records
        ],
        [
            ("9", "response", None, "shared page"),
            ("9", "revisit", "9", "shared page"),
            ("10", "revisit", "9", "shared page"),
            (None, "revisit", "9", "shared page"),
            ("2", "response", None, WARC_LIKE_PAYLOAD),
            ("3", "revisit", "2", WARC_LIKE_PAYLOAD),
            ("4", "response", None, ""),
            ("5", "revisit", "4", ""),
            ("6", "response", None, "own"),
            ("6", "revisit", "6", "own"),
        ],
    )
    pages_by_record = {row.record_id: row.page_id for row in records}
    assert len(pages_by_record) == len(PAGES)
    assert all(
        pages_by_record.get(row.refers_to_record) == row.refers_to for row in records
    )
    assert {"about:blank", "http://d.example/é"} <= {row.url for row in records}


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(archive_dir):
    records = []
    for remaining in (path.read_bytes() for path in archive_dir.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            records.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(records) == len(PAGES)
    assert all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
    )
    assert sum(b"shared page" in record for record in records) == 1
    assert sum(b"identical-payload-digest" in record for record in records) == 6


def read_output_files(folder) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in folder.iterdir()
        if "SUCCESS" not in path.name
    }


def test_task_retries_are_idempotent_and_files_roll_by_size(
    spark, tmp_path, monkeypatch
):
    original_write = warc._write_from_tasks
    attempts = []

    def write_twice(*args):
        for _ in range(2):
            original_write(*args)
            attempts.append(read_output_files(tmp_path / "né w"))

    monkeypatch.setattr(warc, "_write_from_tasks", write_twice)
    pages = make_pages_df(
        spark, [(page_id, "u", f"{page_id:100}") for page_id in range(60)]
    )
    write_archives(
        pages.repartition(3, "page_id"), str(tmp_path / "né w"), bytes_per_file=500
    )
    assert attempts[0] == attempts[1] and all(
        name.endswith(".warc.gz") for name in attempts[1]
    )
    record_counts = [
        len(list(warc_format.parse_records(data))) for data in attempts[1].values()
    ]
    assert (sum(record_counts), max(record_counts)) == (60, 5)


def test_hadoop_only_filesystem_output_matches_local_output(
    spark, archive_dir, tmp_path
):
    mount_key = "fs.viewfs.mounttable.archives.link./mounted"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    path = "viewfs://archives/mounted/new"
    write_archives(make_pages_df(spark), path)
    actual, expected = (
        read_archives(spark, str(folder)) for folder in (path, archive_dir)
    )
    stable_cols = ["record_type", "page_id", "url", "payload_digest", "payload"]
    assert_same_rows(
        actual.select(*stable_cols).collect(), expected.select(*stable_cols).collect()
    )


def test_large_record_ends_with_separator():
    payload = b"x" * (17 << 20)
    record = warc_format.format_record({"WARC-Type": "response"}, payload, len(payload))
    assert record.endswith(warc_format.GZIP_MEMBER_LAST_BYTE.encode())
    assert [parsed for _, parsed in warc_format.parse_records(record)] == [payload]


def test_payloads_below_min_size_are_not_deduplicated(spark, tmp_path, as_if_large):
    write_archives(make_pages_df(spark), str(tmp_path / "new"), min_payload_bytes=11)
    records = read_archives(spark, str(tmp_path / "new")).collect()
    responses = sorted(row.page_id for row in records if row.record_type == "response")
    assert responses == ["2", "4", "5", "6", "6", "9"]
    assert len({row.record_id for row in records}) == len(PAGES)


def test_existing_archives_are_never_overwritten(spark, archive_dir):
    with pytest.raises(FileExistsError, match="already exists"):
        write_archives(make_pages_df(spark, []), str(archive_dir))


def test_reads_third_party_files_and_leaves_orphan_revisit_unresolved(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest:\r\n sha1:abc\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )
    (row,) = resolve_revisits(read_archives(spark, str(tmp_path))).collect()
    assert (row.payload_digest, row.payload, row.payload_bytes) == ("ABC", None, None)


def test_corrupt_file_raises(spark, tmp_path):
    # The record is deliberately truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nx")
    )
    with pytest.raises(PythonException, match="cut.warc.gz is not a sound WARC file"):
        read_archives(spark, str(tmp_path)).collect()


def test_archive_job_lists_every_page(spark, corpus_dir):
    rows = read_rows(corpus_dir, "pages", "page_id", "html")
    pages = [(page_id, (html or "").encode()) for page_id, html in rows]
    originals, expected = {}, []
    for page_id, payload in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in originals else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, originals.get(payload))
        )
        originals.setdefault(payload, page_id)
    assert_same_rows(jobs.archive_pages(spark, corpus_dir).collect(), expected)
