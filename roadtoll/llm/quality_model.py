"""Factorisation machine quality classifier (Rendle, ICDM 2010) on words, text stats and metadata.

Each pairwise feature interaction is the dot product of two latent factor vectors, so the model can
learn that a word matters only in short texts without having seen that pair. The sum-of-squares
identity computes all interactions in one pass over the features. Scoring needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roadtoll.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    find_run_starts,
    sigmoid,
)
from roadtoll.llm.batches import ddl_to_arrow_schema, text_bytes, iter_text_chunks
from roadtoll.llm.measures import measure
from roadtoll.llm.sampling import sample_per_label
from roadtoll.llm.texts import Texts, byte_class
from roadtoll.workspace import checkpoint

CHARACTER_CLASSES = tuple(
    map(
        byte_class, (rb"[A-Z]", rb"[0-9]", rb"[.,]", rb"[!?]", rb"[^\w\s.,!?\x80-\xFF]")
    )
)
LINE_FEEDS = byte_class(rb"\n")

# Feature index layout: text statistics first, then hashed metadata, then hashed words.
NUM_STATISTICS = 8 + len(CHARACTER_CLASSES)
METADATA_BUCKETS = 1 << 10
WORD_BUCKETS = 1 << 15
NUM_FEATURES = NUM_STATISTICS + METADATA_BUCKETS + WORD_BUCKETS

BATCH_ROWS = 64
MIN_STEPS = 400


@dataclass(frozen=True)
class Examples:
    """Concatenated sparse feature vectors. Each vector starts with all the text statistics."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)[:-1]

    def take(self, rows: np.ndarray) -> "Examples":
        sizes = self.sizes[rows]
        indices = np.repeat(
            self.starts[rows] - sizes_to_offsets(sizes)[:-1], sizes
        ) + np.arange(sizes.sum())
        return Examples(self.features[indices], self.values[indices], sizes)


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: a bias, plus per-feature weights, latent factors, centres and scales."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    centres: np.ndarray
    scales: np.ndarray
    metadata_cols: tuple[str, ...]

    def forward(self, examples: Examples) -> tuple[np.ndarray, ...]:
        """Return the log odds, standardised values, value-factor products and their row sums."""
        features = examples.features
        starts = examples.starts
        values = (examples.values - self.centres[features]) * self.scales[features]
        terms = self.factors.take(features, axis=0) * values[:, None]
        sums = np.add.reduceat(terms, starts)
        per_feature = self.weights[features] * values - 0.5 * np.einsum(
            "ij,ij->i", terms, terms
        )
        log_odds = (
            self.bias
            + np.add.reduceat(per_feature, starts)
            + 0.5 * (sums**2).sum(axis=1)
        )
        return log_odds, values, terms, sums


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata_cols: Sequence[str] = (),
    rows_per_label: int = 3000,
    rank: int = 8,
    epochs: int = 6,
    learning_rate: float = 0.1,
    l2_penalty: float = 1e-3,
) -> QualityModel:
    """Train on the 0/1 ``labels``, using at most ``rows_per_label`` full documents per label.

    Samples are weighted so that scores still reflect the original class balance. Other labels, null
    ids and ids with no document are ignored, and an id counts once per distinct label. With no
    training data, the model scores every text 0.5.
    """
    labelled_ids = (
        labels.filter(F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .distinct()
        .join(docs.select(F.col(id_col).alias("id")).distinct(), "id")
    )
    sample, label_counts = sample_per_label(
        checkpoint(labelled_ids.withColumn("ticket", F.xxhash64("id"))), rows_per_label
    )
    schema_ddl = "label int, ticket long, features array<int>, values array<float>"
    schema = ddl_to_arrow_schema(schema_ddl)

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                vectors = extract_features(texts, batch["metadata"][rows])
                list_arrays = (
                    pa.ListArray.from_arrays(sizes_to_offsets(vectors.sizes), column)
                    for column in (vectors.features.astype(np.int32), vectors.values)
                )
                yield pa.record_batch(
                    [batch["label"][rows], batch["ticket"][rows], *list_arrays], schema
                )

    inputs = F.struct(
        text_bytes(text_col).alias("text"), _metadata(docs, metadata_cols)
    )
    train_table = (
        docs.select(F.col(id_col).alias("id"), inputs.alias("inputs"))
        .join(F.broadcast(sample), "id")
        .groupBy("label", "ticket")
        .agg(F.min("inputs").alias("inputs"))
        .select("label", "ticket", "inputs.*")
        .mapInArrow(featurise_batches, schema_ddl)
        .toArrow()
        .sort_by([("ticket", "ascending"), ("label", "ascending")])
    )
    features, values = (
        train_table[name].combine_chunks() for name in ("features", "values")
    )
    columns = features.flatten(), values.flatten(), values.value_lengths()
    examples = Examples(*(column.to_numpy() for column in columns))
    targets = train_table["label"].to_numpy()
    model = _init_model(examples, rank, tuple(metadata_cols))
    if len(targets):
        label_totals = np.array([label_counts.get(label, 0) for label in (0, 1)])
        sample_weights = label_totals[targets] / np.bincount(targets)[targets]
        _train_adagrad(
            model, examples, targets, sample_weights, epochs, learning_rate, l2_penalty
        )
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if score >= 0.5.

    Null text is scored as an empty string, and null metadata is a separate category. All rows are
    kept, texts are not truncated, and existing columns with the output names are overwritten.
    """

    def score(text_array: pa.Array, metadata: pa.Array) -> pa.Array:
        chunks = (
            extract_features(texts, metadata[rows])
            for rows, texts in iter_text_chunks(text_array)
        )
        return pa.array(
            np.concatenate([sigmoid(model.forward(chunk)[0]) for chunk in chunks])
        )

    score_udf = F.arrow_udf(score, "double").asNondeterministic()
    scores = score_udf(text_bytes(text_col), _metadata(docs, model.metadata_cols))
    predicted = (F.col("score") >= 0.5).cast("int")
    return docs.withColumn("score", scores).withColumn("predicted", predicted)


def extract_features(texts: Texts, metadata: pa.ListArray) -> Examples:
    """Build sparse vectors of text statistics, one-hot metadata and sqrt word-bucket frequency."""
    words = texts.lower().words()
    counts = measure(texts)
    row_bucket_keys = np.sort(
        words.owners * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).astype(np.int64)
    )
    run_starts = find_run_starts(row_bucket_keys)
    row_ids, buckets = np.divmod(row_bucket_keys[run_starts], WORD_BUCKETS)
    term_freqs = (
        np.diff(run_starts, append=len(row_bucket_keys)) / words.counts[row_ids]
    )

    n_words = np.maximum(words.counts, 1)
    n_lines = texts.count(LINE_FEEDS) + 1
    ratios = [
        counts["n_symbols"] / n_words,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        np.bincount(row_ids, minlength=len(texts)) / n_words,
        np.bincount(row_ids, term_freqs**2, len(texts)),
        *(
            texts.count(char_class) / (texts.sizes + 1)
            for char_class in CHARACTER_CLASSES
        ),
    ]
    lengths = [words.counts, counts["word_chars"] / n_words, words.counts / n_lines]
    statistics = np.vstack([np.log1p(lengths), np.sqrt(ratios)])

    meta_buckets = metadata.flatten().to_numpy()
    stat_feature_ids, stat_row_ids = np.indices(statistics.shape).reshape(2, -1)
    feature_groups = [
        (stat_row_ids, stat_feature_ids, statistics.ravel()),
        (
            sizes_to_segment_ids(metadata.value_lengths().to_numpy()),
            NUM_STATISTICS + meta_buckets,
            np.ones(len(meta_buckets)),
        ),
        (row_ids, NUM_STATISTICS + METADATA_BUCKETS + buckets, np.sqrt(term_freqs)),
    ]
    row_ids, features, values = map(np.concatenate, zip(*feature_groups, strict=True))
    order = np.argsort(row_ids, kind="stable")
    return Examples(
        features[order], values[order].astype(np.float32), np.bincount(row_ids)
    )


def _metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a bucket, binning numbers by sign and order of magnitude."""

    def to_category(name: str) -> Column:
        if not isinstance(docs.select(name).schema[0].dataType, NumericType):
            return F.col(name).cast("string")
        value = F.col(name).cast("double")
        return F.signum(value) * F.rint(F.log2(1 + F.abs(value)))

    hashes = (F.xxhash64(F.lit(name), to_category(name)) for name in columns)
    buckets = F.array(*(F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes))
    return buckets.cast("array<int>").alias("metadata")


def _init_model(
    examples: Examples, rank: int, metadata_cols: tuple[str, ...]
) -> QualityModel:
    centres = np.zeros(NUM_FEATURES)
    scales = np.ones(NUM_FEATURES)
    factors = np.zeros((NUM_FEATURES, rank))
    if len(examples.sizes):
        statistics = examples.values[examples.features < NUM_STATISTICS].reshape(
            -1, NUM_STATISTICS
        )
        centres[:NUM_STATISTICS] = statistics.mean(axis=0)
        scales[:NUM_STATISTICS] = 1 / np.maximum(statistics.std(axis=0), 0.05)
        seen_features = np.unique(examples.features)
        factors[seen_features] = np.random.default_rng(0).normal(
            0, 0.01, (len(seen_features), rank)
        )
    return QualityModel(
        np.zeros(1), np.zeros(NUM_FEATURES), factors, centres, scales, metadata_cols
    )


def _train_adagrad(
    model: QualityModel,
    examples: Examples,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    epochs: int,
    learning_rate: float,
    l2_penalty: float,
) -> None:
    """Minimise the L2-regularised log loss with mini-batch AdaGrad, updating ``model`` in place."""
    parameters = (model.bias, model.weights, *model.factors.T)
    accumulators = [np.full(len(parameter), 1e-3) for parameter in parameters]
    rng = np.random.default_rng(0)
    num_batches = -(-len(targets) // BATCH_ROWS)
    for _ in range(max(epochs, MIN_STEPS // num_batches)):
        for rows in np.array_split(rng.permutation(len(targets)), num_batches):
            batch = examples.take(rows)
            log_odds, values, terms, sums = model.forward(batch)
            batch_weights = sample_weights[rows] / sample_weights[rows].sum()
            errors = (sigmoid(log_odds) - targets[rows]) * batch_weights
            row_ids = sizes_to_segment_ids(batch.sizes)
            weight_grads = errors[row_ids] * values
            factor_grads = (sums[row_ids] - terms) * weight_grads[:, None]
            gradients = [errors.sum(keepdims=True)] + [
                np.bincount(batch.features, grad, NUM_FEATURES) + l2_penalty * parameter
                for grad, parameter in zip(
                    (weight_grads, *factor_grads.T), parameters[1:], strict=True
                )
            ]
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients, strict=True
            ):
                accumulator += gradient**2
                parameter -= learning_rate * gradient / np.sqrt(accumulator)
