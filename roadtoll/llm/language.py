"""Two-stage language identification: predict the family, then the language within it.

Both stages use majority voting among one-vs-one linear SVMs over hashed byte n-grams. An SVM that
only has to separate Spanish from French can use all its weights for the features that distinguish
them. Each SVM is trained in its own task, and inference requires no shuffle.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.arrays import sizes_to_segment_ids, sigmoid
from roadtoll.llm.batches import map_texts_to_struct, with_struct_fields
from roadtoll.llm.sampling import MAX_LABELS, sample_per_label
from roadtoll.llm.texts import Texts, byte_class
from roadtoll.operators.small_tables import create_literal_df

UNDETERMINED_LANGUAGE = "und"

# ISO 639-1 codes of closely related languages.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

LETTER_BYTES = byte_class(rb"[a-z\x80-\xFF]")
FEATURE_BITS = 12
NUM_FEATURES = 1 << FEATURE_BITS

# Augment each training text with an excerpt of this length, to improve accuracy on short texts.
EXCERPT_CHARS = 30
# Also mix in this fraction of an opposite-class text, so mixed texts get their majority language.
MIXUP_RATIO = 0.35
SVM_EPOCHS = 12
# Sigmoid slope chosen so that a text on an SVM's margin gets a confidence of 0.98.
CONFIDENCE_SLOPE = 4.0
MAX_MODEL_BYTES = 128 << 20


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier over the classes in ``options``, with one ``weights`` row per pair, in order."""

    options: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-voted class and its minimum pairwise confidence, which breaks ties."""
        pairs = combinations(range(len(self.options)), 2)
        votes = np.zeros((len(features), len(self.options)))
        confidence = np.ones_like(votes)
        for (first, second), margins in zip(
            pairs, self.weights @ features.T, strict=True
        ):
            for class_idx, margin in ((first, margins), (second, -margins)):
                votes[:, class_idx] += margin > 0
                pair_confidence = sigmoid(CONFIDENCE_SLOPE * margin)
                confidence[:, class_idx] = np.minimum(
                    confidence[:, class_idx], pair_confidence
                )
        best = (votes + confidence / 2).argmax(axis=1)
        return (
            np.array(self.options, object)[best],
            confidence[np.arange(len(votes)), best],
        )


@dataclass(frozen=True)
class SparseVectors(Sequence):
    """Half-precision feature vectors that store only their nonzero entries."""

    packed: Sequence[bytes]

    @staticmethod
    def pack(vector: np.ndarray) -> bytes:
        indices = np.flatnonzero(vector)
        return (
            indices.astype(np.uint16).tobytes()
            + vector[indices].astype(np.float16).tobytes()
        )

    def __len__(self) -> int:
        return len(self.packed)

    def __getitem__(self, row: int) -> np.ndarray:
        indices, values = np.frombuffer(self.packed[row], np.uint16).reshape(2, -1)
        vector = np.zeros(NUM_FEATURES, np.uint16)
        vector.put(indices, values)
        return vector.view(np.float16)


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model: one family classifier, plus a language classifier per family."""

    family_vote: OneVsOneClassifier
    language_votes: dict[str, OneVsOneClassifier]

    def predict(self, texts: Texts) -> dict[str, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        families = np.full(len(texts), None, object)
        scores = np.zeros(len(texts))
        if self.language_votes:
            features = extract_ngram_features(texts)
            non_empty = texts.sizes > 0
            families[non_empty], scores[non_empty] = self.family_vote.decide(
                features[non_empty]
            )
            for family, classifier in self.language_votes.items():
                in_family = families == family
                languages[in_family], confidence = classifier.decide(
                    features[in_family]
                )
                scores[in_family] *= confidence
        # Round off floating-point noise, which varies with the batch size.
        return {"lang_pred": languages, "score": scores.round(9), "family": families}


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    rows_per_language: int = 1000,
    cost: float = 1.0,
    max_languages: int = MAX_LABELS,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Train a model on at most ``rows_per_language`` full texts per language in ``label_col``.

    Rows with a null label or no letters are ignored, and texts are deduplicated. A language not
    listed in ``families`` forms its own family. With no training data, the model predicts
    undetermined for every text. ``cost`` is the SVM penalty for margin violations.

    Every task receives the full model, which has one SVM per pair of families and per pair of
    languages within a family. Raises an error if the model size exceeds ``max_model_bytes`` or the
    number of labels exceeds ``max_languages``.
    """
    labelled_df = docs.select(
        F.col(label_col).cast("string").alias("label"),
        F.col(text_col).alias("text"),
        F.xxhash64(text_col).alias("ticket"),
    ).filter(F.col("label").isNotNull() & _has_letter("text"))
    sample_df, languages = sample_per_label(
        labelled_df, rows_per_language, max_languages
    )

    family_by_language = {
        code: family for family, codes in families.items() for code in codes
    }
    by_family: dict[str, list[str]] = {}
    for language in sorted(languages):
        by_family.setdefault(family_by_language.get(language, language), []).append(
            language
        )
    by_family = dict(sorted(by_family.items()))
    class_maps = [
        by_family,
        *({code: [code] for code in codes} for codes in by_family.values()),
    ]
    pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    if 8 * NUM_FEATURES * len(pairs) > max_model_bytes:
        raise ValueError(
            f"{len(pairs)} machines are too many. Group the languages in families."
        )

    weights = _fit_pairwise_svms(sample_df, pairs, rows_per_language, cost)
    ends = np.cumsum([math.comb(len(class_map), 2) for class_map in class_maps])
    classifiers = map(
        OneVsOneClassifier, map(tuple, class_maps), np.split(weights, ends[:-1])
    )
    return LanguageModel(
        next(classifiers), dict(zip(by_family, classifiers, strict=True))
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``family``, and a 0 to 1 confidence ``score`` covering both stages.

    A text that is null or has no letters gets ``und``, a null family and a score of 0. Tied votes
    are broken by the highest minimum pairwise confidence, then by name. All rows are kept, texts
    are not truncated, and existing columns with the output names are overwritten.
    """
    text = F.when(_has_letter(text_col), F.col(text_col))
    schema = "lang_pred string, score double, family string"
    return with_struct_fields(docs, map_texts_to_struct(model.predict, text, schema))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.4,
) -> DataFrame:
    """Keep the rows whose language is identified with a score of at least ``min_score``.

    Null and empty texts are dropped. Duplicate rows are all kept or all dropped, and no column is
    modified.
    """
    nested_df = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    accepted = (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        F.col("score") >= min_score
    )
    return identify_language(nested_df, model).filter(accepted).select("row.*")


def extract_ngram_features(texts: Texts) -> np.ndarray:
    """Return a unit vector per text: square-root frequencies of hashed 1- to 3-byte n-grams."""
    texts = texts.lower()
    is_letter = texts.mask(LETTER_BYTES)
    codes = np.pad(np.frombuffer(texts.data, np.uint8) * is_letter, 1).astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[is_letter]
    row_offsets = sizes_to_segment_ids(texts.count(LETTER_BYTES)) * NUM_FEATURES
    counts = np.zeros(len(texts) * NUM_FEATURES)
    for order, mask in enumerate((0x00FF00, 0x00FFFF, 0xFFFFFF)):
        hashed = ((trigrams & mask) + (order << 24)) * np.uint32(
            0x9E3779B1
        ) >> 32 - FEATURE_BITS
        counts += np.bincount(row_offsets + hashed, minlength=len(counts))
    counts = counts.reshape(len(texts), NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_linear_svm(
    features: Sequence[np.ndarray], signs: np.ndarray, cost: float
) -> np.ndarray:
    """Return weights that minimise the regularised squared hinge loss, with balanced classes.

    Uses dual coordinate descent (Hsieh et al., ICML 2008).
    """
    class_sizes = np.where(signs > 0, np.sum(signs > 0), np.sum(signs < 0))
    diagonal = class_sizes / (cost * len(signs))
    weights = np.zeros(len(features[0]))
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(SVM_EPOCHS):
        for row in rng.permutation(len(signs)):
            vector = features[row].astype(np.float64)
            gradient = signs[row] * (weights @ vector) - 1 + diagonal[row] * duals[row]
            step = max(-duals[row], -gradient / (vector @ vector + diagonal[row]))
            if step:
                duals[row] += step
                weights += step * signs[row] * vector
    return weights


def _iter_mixup_features(
    features: Sequence[np.ndarray], signs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each text's features mixed with those of a text from the opposite class."""
    others = {sign: np.flatnonzero(signs != sign) for sign in (1, -1)}
    for row, sign in enumerate(signs):
        pair = np.array(
            [features[row], features[others[sign].take(row, mode="wrap")]], np.float64
        )
        yield np.sqrt([1 - MIXUP_RATIO, MIXUP_RATIO] @ pair**2).astype(
            features[row].dtype
        )


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _fit_pairwise_svms(
    sample_df: DataFrame,
    class_pairs: Sequence[tuple[list, list]],
    rows_per_class: int,
    cost: float,
) -> np.ndarray:
    """Return a row of SVM weights per pair of language lists. The first is the positive class."""
    if not class_pairs:
        return np.zeros((0, NUM_FEATURES))
    quotas_df = create_literal_df(
        sample_df.sparkSession,
        [
            (pair_id, language, sign, math.ceil(rows_per_class / len(class_languages)))
            for pair_id, pair in enumerate(class_pairs)
            for sign, class_languages in zip((1, -1), pair, strict=True)
            for language in class_languages
        ],
        "contest int, label string, sign int, quota int",
    )

    def pack_features(texts: Texts) -> dict[str, list[bytes]]:
        return {"vector": list(map(SparseVectors.pack, extract_ngram_features(texts)))}

    def fit_pair(table: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in ("ticket", "label", "view")]
        order = pc.sort_indices(table, sort_keys).to_numpy()
        # The vectors dominate the task's memory, so leave them in Arrow buffers to avoid a copy.
        packed = [table["vector"][row].as_buffer() for row in order]
        signs, views = (table[name].to_numpy()[order] for name in ("sign", "view"))
        full_rows = np.flatnonzero(views == 0)
        mixup = _iter_mixup_features(
            SparseVectors([packed[row] for row in full_rows]), signs[full_rows]
        )
        features = SparseVectors([*packed, *map(SparseVectors.pack, mixup)])
        weights = fit_linear_svm(features, np.append(signs, signs[full_rows]), cost)
        return pa.table(
            {"contest": table["contest"][:1], "weights": [weights.tobytes()]}
        )

    excerpt_start = F.greatest(
        F.lit(1), ((F.length("text") - EXCERPT_CHARS) / 2).cast("int")
    )
    views = F.array("text", F.substring("text", excerpt_start, EXCERPT_CHARS))
    svm_rows = (
        sample_df.select(
            "label", "ticket", "rank", F.posexplode(views).alias("view", "text")
        )
        .withColumn(
            "vector",
            map_texts_to_struct(pack_features, "text", "vector binary")["vector"],
        )
        .join(F.broadcast(quotas_df), "label")
        .filter(F.col("rank") <= F.col("quota"))
        .select("contest", "ticket", "label", "view", "sign", "vector")
        .groupBy("contest")
        .applyInArrow(fit_pair, "contest int, weights binary")
        .collect()
    )
    return np.array([np.frombuffer(svm_row.weights) for svm_row in sorted(svm_rows)])
