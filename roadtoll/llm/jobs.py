"""Jobs that run each corpus operator on a data directory and return a per-document report.

Large outputs, such as token ids and cleaned texts, are reported as SHA-256 digests so that runs can
be compared cheaply. Call the operators directly to get the full outputs. Jobs that train a model
exclude a fixed fold of the documents and flag it as ``held_out`` for evaluation.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.llm import (
    alignment,
    bpe,
    decontamination,
    encoders,
    host_rules,
    language,
    manifest,
    quality_model,
    repeats,
    secret_scan,
    sequences,
    simhash,
    suffix_tree,
    warc,
)
from roadtoll.workspace import new_scratch_path

# The columns hashed into each document's manifest leaf, in hashing order.
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int, fold: int) -> Column:
    """Flag rows where ``crc32(doc_id) % n_folds`` equals ``fold``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a model trained on the ``lang`` of 4/5 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    model = language.fit_language_model(docs.filter(~is_held_out))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", is_held_out, "lang_pred", "score", "family")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts whose SimHashes of four-word shingles are within Hamming distance 4."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report what was removed and kept.

    A 50-word passage is usually shorter than 400 bytes and so is not removed. ``n_passages`` still
    includes such passages: it counts repeated spans of at least 256 bytes and more than 50 words.
    """
    docs = read_table(spark, data_dir, "documents")
    deduplicated = repeats.remove_repeats(docs, min_bytes=400, report_bytes=256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.col("n_removed") / F.greatest("n_bytes", F.lit(1))).alias("removed_share"),
        repeats.count_passages(min_words=51).alias("n_passages"),
    )


def score_with_suffix_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(7, 2)
    model = suffix_tree.fit_suffix_tree(docs.filter(~is_held_out))
    train_tokens = F.lit(model.token_count).cast("long").alias("train_tokens")
    scores = suffix_tree.score_texts(docs, model)
    return scores.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each text's plaintext secrets, and the spans of all secrets."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_secrets, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret["layers"]) == 0
    )
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_kind, secret_scan.DETECTORS),
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each text's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = bpe.load_vocabulary(spark, tokenizer_path)
    return bpe.encode_texts(
        docs, vocabulary, packed=True, decoded_col="decoded"
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality with a model trained on the ``labels`` of 2/3 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = quality_model.fit_quality_model(docs, labels, metadata_cols=["n_chars"])
    return quality_model.score_quality(docs, model).select(
        "doc_id", is_held_out, "score", "predicted"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` as deduplicated WARC files in a new directory and list their records."""
    pages = read_table(spark, data_dir, "pages")
    path = archive_dir or new_scratch_path(spark)
    warc.write_archives(pages, path, min_payload_bytes=0)
    id_type = pages.schema["page_id"].dataType
    return warc.resolve_revisits(
        warc.read_archives(spark, path, with_payloads=False)
    ).select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type),
    )


def judge_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's quality metrics and whether it and its ``source`` host pass the rules."""
    return host_rules.apply_host_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_rejected",
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's 10-gram overlap with ``benchmark`` and the items that it matches."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and report each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = encoders.load_byte_tokenizer(spark, tokenizer_path)
    packing = sequences.Packing(max_tokens=2048, separator_id=1)
    return sequences.pack_sequences(
        docs, tokenizer, packing=packing, packed=True
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def audit_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle manifest grouped by language and verify each document's inclusion proof.

    To test tamper detection, a third of the documents are verified with A-Z lowercased.
    Verification must fail for exactly those whose text changes as a result.
    """
    docs = read_table(spark, data_dir, "documents")
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    tampered_cols = {
        "text": F.when(held_out(3, 0), lowercased).otherwise(F.col("text"))
    }
    return manifest.build_manifest(
        docs, MANIFEST_FIELDS, presented=tampered_cols
    ).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def align_tokenizers(
    spark: SparkSession,
    data_dir: str,
    path_a: str | None = None,
    path_b: str | None = None,
) -> DataFrame:
    """Align each text's byte-level BPE and SentencePiece tokens and score how typical that is."""
    corpus = alignment.align_corpus(
        read_table(spark, data_dir, "documents"),
        encoders.load_byte_tokenizer(spark, path_a, prefix=" ", special_tokens=False),
        encoders.load_sentencepiece_tokenizer(spark, path_b),
    )
    scores = alignment.score_documents(corpus, alignment.count_pairs(corpus))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return scores.withColumn("groups_sha256", digest).drop("groups")


JOBS = {
    job.__name__: job
    for job in (
        predict_languages,
        group_near_duplicates,
        cut_repeated_passages,
        score_with_suffix_tree,
        scan_for_secrets,
        encode_and_decode,
        classify_quality,
        archive_pages,
        judge_by_host,
        find_benchmark_leaks,
        pack_documents,
        audit_manifest,
        align_tokenizers,
    )
}
