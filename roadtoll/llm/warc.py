"""Read and write deduplicated WARC archives, where duplicate payloads become revisit records.

Only headers are shuffled, by payload digest, to select the originals and resolve the revisits.
Each task names and writes its own files. Writes are idempotent: a retried task writes the same
records under the same file names, so it leaves no duplicates.
"""

import base64
import math
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import filesystem
from roadtoll.llm import warc_format
from roadtoll.llm.batches import ddl_to_arrow_schema, text_bytes
from roadtoll.operators.joins import join_lookup, join_parent
from roadtoll.workspace import checkpoint, stage

RECORDS_PER_BATCH = 256

RECORD_FIELDS = (
    "record_id string, record_type string, page_id string, url string, date string, "
    "refers_to_record string, payload_digest string, payload_bytes long, payload binary"
)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_payload_bytes: int = 0,
    records_per_file: int = 50_000,
    bytes_per_file: int = 128 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row, with generated headers, to ``*.warc.gz`` files in a new directory.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the row with the smallest id
    becomes the response and the others become revisits of it. Null ids sort last, URLs break ties,
    and only one of several identical rows becomes the response. A null payload is written as empty
    and a null URL as ``about:blank``. Other columns are ignored, and an empty table produces a
    directory with no records.

    Files roll over at ``records_per_file`` records, or once their uncompressed payloads reach
    ``bytes_per_file``. If Spark can access the filesystem but Arrow cannot, the write falls back to
    Spark's output committer, which produces the same format in files named ``part-*.txt``.
    """
    if min(records_per_file, bytes_per_file) < 1:
        raise ValueError("A file must have room for a record.")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    capture = F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.coalesce(url_col, F.lit("about:blank")).alias("url"),
    )
    payload = text_bytes(payload_col)
    spark = pages.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} already exists.")
    rows = pages.select(
        F.unhex(F.sha1(payload)).alias("digest"),
        capture.alias("capture"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    records = _deduplicate_payloads(rows, min_payload_bytes)

    is_revisit = F.isnotnull("original")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("capture", F.col("serial"), date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("capture.url"),
        warc_format.PAGE_ID_FIELD: F.col("capture.id").cast("string"),
        "WARC-Profile": F.when(is_revisit, warc_format.IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original", F.lit(-1), date)),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
    }
    header_cols = (
        F.make_valid_utf8(value).alias(name) for name, value in headers.items()
    )
    sorted_records = records.sortWithinPartitions("capture", "digest", "serial")
    output_df = sorted_records.select("digest", "size", "payload", *header_cols)
    if arrow_target := _resolve_arrow_filesystem(spark, path):
        _write_from_tasks(output_df, *arrow_target, records_per_file, bytes_per_file)
        filesystem.touch(spark, f"{path}/_SUCCESS")
    else:
        mean_size = rows.agg(F.avg("size")).first()[0] or 1
        records_per_file = min(records_per_file, math.ceil(bytes_per_file / mean_size))
        _write_with_committer(output_df, path, records_per_file)


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the responses and revisits in a directory of WARC files as ``RECORD_FIELDS`` rows.

    A response's size and base32 SHA-1 digest are computed from its payload. A revisit has only the
    digest declared in its header. Each task loads one whole file at a time, and a corrupt file
    raises an error.
    """
    schema = ddl_to_arrow_schema(RECORD_FIELDS)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                rows = _parse_record_rows(
                    file_path.as_py(), content.as_py(), with_payloads
                )
                while chunk := list(islice(rows, RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="{*.warc,*.warc.gz,part-*.txt}"
    )
    records = files.select("path", "content").mapInArrow(parse_files, RECORD_FIELDS)
    return records if with_payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's size, payload (if read) and ``refers_to`` page id from its response.

    A revisit matches the response it references if their digests agree, and otherwise the response
    with the same digest and the smallest record id. Unmatched revisits keep nulls in these columns.
    """
    records = stage(records)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.filter(F.col("record_type") == "response")
    revisits = records.filter(F.col("record_type") == "revisit").drop(*payload_cols)

    revisit_digests = revisits.select("payload_digest").distinct()
    originals = stage(
        join_lookup(responses, revisit_digests, ["payload_digest"], "inner")
    )
    by_digest = _min_per_group(
        originals, ["payload_digest"], ["record_id", "page_id", *payload_cols]
    )
    by_record_id = _min_per_group(
        originals, ["payload_digest", "record_id"], ["page_id"]
    )
    by_record_id = by_record_id.toDF("payload_digest", "refers_to_record", "named")

    revisits = stage(
        join_parent(
            revisits, by_record_id, ["payload_digest", "refers_to_record"], "left"
        )
    )
    refers_to = F.when(F.isnull("named"), F.col("first.page_id")).otherwise(
        F.col("named.page_id")
    )
    resolved = (
        join_parent(revisits, by_digest, ["payload_digest"], "left", measure=True)
        .withColumns(
            {"refers_to": refers_to}
            | {name: F.col("first")[name] for name in payload_cols}
        )
        .drop("first", "named")
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _min_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(F.min(F.struct(*columns)).alias("first"))


def _deduplicate_payloads(rows: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Add the ``original`` capture to revisits, and a ``serial`` to distinguish duplicate rows."""
    is_eligible = F.col("size") >= min_payload_bytes
    serial = F.monotonically_increasing_id()
    headers = stage(
        rows.filter(is_eligible).drop("payload").withColumn("serial", serial)
    )
    originals = (
        headers.groupBy("digest")
        .agg(
            F.min(F.struct("capture", "serial")).alias("first"),
            F.count("*").alias("captures"),
        )
        .filter(F.col("captures") > 1)
    )
    revisits = stage(
        join_lookup(headers, originals, ["digest"], "inner")
        .filter(F.col("serial") != F.col("first.serial"))
        .select(*headers.columns, F.col("first.capture").alias("original"))
    )

    has_exact_duplicate = F.bool_or(F.col("capture") == F.col("original")).alias(
        "has_twin"
    )
    duplicate_digests = checkpoint(
        revisits.groupBy("digest", "original").agg(has_exact_duplicate)
    )
    joined = join_lookup(rows, duplicate_digests, ["digest"])
    is_original = F.col("capture") == F.col("original")
    responses = joined.filter(F.isnull("original") | (is_original & ~F.col("has_twin")))
    if not duplicate_digests.filter("has_twin").isEmpty():
        exact_duplicates = joined.filter(is_original & F.col("has_twin"))
        responses = responses.unionByName(exact_duplicates.dropDuplicates(["digest"]))
    responses = responses.withColumn("serial", serial).select(
        *rows.columns,
        F.when(is_eligible, -1).otherwise(F.col("serial")).alias("serial"),
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _record_id(capture_col: str, serial: Column, date: str) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's id without a lookup."""
    name = F.concat_ws(
        " ", F.lit(date), F.hex("digest"), F.to_json(capture_col), serial.cast("string")
    )
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bytes, int]]:
    """Yield each row's compressed record and the size of the payload stored in it."""
    for batch in batches:
        for start in range(0, len(batch), RECORDS_PER_BATCH):
            for row in batch.slice(start, RECORDS_PER_BATCH).to_pylist():
                size = row.pop("size")
                payload = row.pop("payload") or b""
                row["WARC-Payload-Digest"] = (
                    "sha1:" + base64.b32encode(row.pop("digest")).decode()
                )
                yield warc_format.format_record(row, payload, size), len(payload)


def _resolve_arrow_filesystem(
    spark: SparkSession, path: str
) -> tuple[pyarrow.fs.FileSystem, str] | None:
    """Create the directory via Spark and return its Arrow filesystem and path, if accessible."""
    hadoop_fs, hadoop_path = filesystem.resolve_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    uri = re.sub(
        "^s3a:", "s3:", hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )
    try:
        arrow_fs, arrow_path = pyarrow.fs.FileSystem.from_uri(uri)
        is_accessible = (
            arrow_fs.get_file_info(arrow_path).type == pyarrow.fs.FileType.Directory
        )
    except (OSError, pa.ArrowException):
        return None
    return (arrow_fs, arrow_path) if is_accessible else None


def _write_from_tasks(
    ready: DataFrame,
    store: pyarrow.fs.FileSystem,
    folder: str,
    max_records: int,
    max_bytes: int,
) -> None:
    def buffer_next_file(records: Iterator[tuple[bytes, int]]) -> bytearray:
        content, total_bytes = bytearray(), 0
        for record, size in islice(records, max_records):
            content += record
            if (total_bytes := total_bytes + size) >= max_bytes:
                break
        return content

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        records = _serialize_records(batches)
        for file_index, content in enumerate(
            iter(lambda: buffer_next_file(records), b"")
        ):
            final_path = (
                f"{folder}/part-{task_context.partitionId():06}-{file_index:04}.warc.gz"
            )
            # Object store writes are atomic, but local and HDFS writes need a temp file and rename.
            needs_rename = store.type_name in ("local", "hdfs")
            write_path = (
                f"{folder}/.attempt-{task_context.taskAttemptId()}"
                if needs_rename
                else final_path
            )
            with store.open_output_stream(write_path, compression=None) as stream:
                stream.write(content)
            if needs_rename:
                store.move(write_path, final_path)
            yield pa.record_batch({"name": [final_path]})

    ready.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def _write_with_committer(ready: DataFrame, path: str, max_records: int) -> None:
    """Write records with Spark's text writer, which passes bytes through unchanged.

    Each record's last byte is stripped, then restored by the line separator.
    """

    def serialize_without_last_byte(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record[:-1] for record, _ in _serialize_records(batches))
        while chunk := list(islice(records, RECORDS_PER_BATCH)):
            yield pa.record_batch({"record": chunk})

    lines = ready.mapInArrow(serialize_without_last_byte, "record binary").selectExpr(
        "string(record)"
    )
    writer = lines.write.mode("append").option("maxRecordsPerFile", max_records)
    writer.text(path, compression="none", lineSep=warc_format.GZIP_MEMBER_LAST_BYTE)


def _parse_record_rows(
    file_name: str, content: bytes, with_payloads: bool
) -> Iterator[dict]:
    try:
        for headers, payload in warc_format.parse_records(content):
            row = {
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "page_id": headers.get(warc_format.PAGE_ID_FIELD.lower()),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "refers_to_record": headers.get("warc-refers-to"),
            }
            if row["record_type"] == "response":
                yield row | {
                    "payload_digest": warc_format.base32_sha1(payload),
                    "payload_bytes": len(payload),
                    "payload": payload if with_payloads else None,
                }
            elif row["record_type"] == "revisit":
                declared_digest = headers.get("warc-payload-digest", "").rpartition(
                    ":"
                )[2]
                yield row | {"payload_digest": declared_digest.upper() or None}
    except (EOFError, OSError, ValueError, zlib.error) as error:
        raise ValueError(f"{file_name} is not a sound WARC file: {error}") from error
