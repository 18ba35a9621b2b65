"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns. The first stage drops null texts and the second drops
duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.llm import bpe, decontamination, language, secret_scan, simhash
from roadtoll.llm.batches import with_batch_limit, temp_column_name
from roadtoll.llm.jobs import read_table
from roadtoll.workspace import recording_scratch, remove_scratch, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts with no letters or no confident language match, using a model fit on ``lang``.

    If no document has a language label, the model has no classes and all rows are dropped.
    """
    docs = with_batch_limit(docs)
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate near-duplicate texts, keeping the row with the smallest ``doc_id`` per group.

    Null ids sort last, and all texts without words form a single group.
    """
    return simhash.drop_near_duplicates(
        with_batch_limit(docs), shingle_words=4, max_distance=4
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that share a 10-word n-gram with an item in the ``benchmark`` table.

    Shorter items must match in full. Null and empty texts are kept, and nothing is dropped if the
    benchmark is empty.
    """
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.drop_contaminated(
        with_batch_limit(docs), with_batch_limit(benchmark_df)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets in every text and recompute ``n_chars`` for the texts that change.

    No rows are dropped, and null texts stay null. ``n_chars`` is not added if the input lacks it.
    """
    original_col = temp_column_name("before")
    masked_df = secret_scan.redact_secrets(
        with_batch_limit(docs).withColumn(original_col, F.col("text"))
    )
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    if "n_chars" in docs.columns:
        masked_df = masked_df.withColumn("n_chars", n_chars)
    return masked_df.drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add BPE ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    Null texts have no tokens. Existing columns with these names are overwritten.
    """
    docs = with_batch_limit(docs)
    decoded_col = temp_column_name("decoded")
    encoded_df = bpe.encode_texts(
        docs, bpe.load_vocabulary(spark), decoded_col=decoded_col
    )
    round_trips = F.col(decoded_col) == F.coalesce("text", F.lit(""))
    return encoded_df.withColumn("round_trips", round_trips).drop(decoded_col)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Once a stage's output is written, the previous stage's scratch tables are deleted.
    """
    docs = read_table(spark, data_dir, "documents")
    previous_paths = []
    for _, stage_fn in STAGES:
        with recording_scratch() as scratch_paths:
            result_df, path = stage_fn(spark, docs, data_dir), new_scratch_path(spark)
            result_df.write.parquet(path)
        remove_scratch(spark, only=previous_paths)
        docs = spark.read.schema(result_df.schema).parquet(path)
        previous_paths = scratch_paths
    return docs
