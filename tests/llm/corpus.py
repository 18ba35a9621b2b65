"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.operators.small_tables import create_literal_df

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64",
            text="string",
            lang="string",
            source="string",
            n_chars="int64",
        )
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
}

SYLLABLES = {
    "en": "th ing er ed wh sh ly ou the and".split(),
    "de": "sch ung ein keit pf tz ü ö der und".split(),
    "es": "ción ñ ado ll rr os ue í el que".split(),
    "fr": "eau é è oi aux ment ç ê le que".split(),
}


def generate_text(seed: int, num_words: int = 80, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# (doc_id, text): nulls, empty and very long texts, duplicate IDs and rows, special characters.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two WORDS"),
    (6, "1234 !!! 5678"),
    (7, "É é \N{KELVIN SIGN} 日本語\x00のテキスト 😀\x1c\u0085 <|endoftext|> end"),
    (8, generate_text(8)),
    (8, generate_text(8)),
    (8, generate_text(9)),
    (None, generate_text(10)),
    (None, generate_text(10)),
    (None, None),
    (-11, generate_text(11, 120_000)),
    (12, "a" * 3000),
    (13, "same line\n" * 40),
]


def make_text_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with output or intermediate columns, or need quoting."""
    intermediate_columns = (
        "id",
        "key",
        "row",
        "label",
        "count",
        "digest",
        "serial",
        "a.b c",
    )
    return df.withColumns(
        {name: F.lit("extra") for name in (*intermediate_columns, *output_columns)}
    )


def make_corpus_dir(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the tables as Parquet, padding short rows with nulls. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def in_fold(doc_id: int | None, num_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold
