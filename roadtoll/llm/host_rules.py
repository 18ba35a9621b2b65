"""Rule-based quality filtering of documents and their source hosts.

If most of a host's documents fail a rule, the rest are unlikely to be good. However, a small sample
such as two failures out of three is weak evidence, so each host's failure rate is shrunk towards
the global rate using a beta prior estimated from all hosts (Kleinman, JASA 1973).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.batches import map_texts_to_struct, flatten_struct, with_struct_fields
from roadtoll.llm.measures import MEASURE_SCHEMA, measure
from roadtoll.operators.joins import join_lookup
from roadtoll.workspace import checkpoint, stage

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTHS = (2.0, 1e6)

# Captures the host of a URL or bare hostname, excluding user info, a leading "www." and the port.
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#]*?)\.?(?::\d+)?\s*(?:[/?#]|$)"


@dataclass(frozen=True)
class RuleThresholds:
    """The first two rules reject a document. All four count towards its host's failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_lines: int = 20
    max_host_failure_rate: float = 0.5


def domain_of(url_or_host: Column | str) -> Column:
    """Extract the lowercased host, or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url_or_host), HOST_PATTERN, 1), F.lit(""))


def apply_host_rules(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    keep: Sequence[str] = ("doc_id",),
    rules: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return each document's ``keep`` columns, quality metrics, host verdict and ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (the number of words in repeated 8-grams). ``base_failed`` flags texts that
    are too short, including empty ones, or too repetitive. A document is kept unless it or its host
    fails. Documents without a host are evaluated on their own, and a rate equal to the threshold
    passes. A null text is treated as empty, duplicate rows are counted separately, and output
    columns overwrite ``keep`` columns of the same name.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    any_failed = (
        base_failed
        | (F.col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (F.col("n_dup_lines") > rules.max_duplicate_lines)
    )
    rows = docs.select(
        F.struct(*keep).alias("row"),
        domain_of(host_col).alias("host"),
        F.col(text_col).alias("text"),
    )
    doc_metrics = stage(
        with_struct_fields(rows, map_texts_to_struct(measure, "text", MEASURE_SCHEMA))
        .withColumns({"base_failed": base_failed, "any_failed": any_failed})
        .drop("text")
    )
    verdicts = compute_host_verdicts(doc_metrics, rules.max_host_failure_rate)
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    result = join_lookup(
        doc_metrics,
        verdicts.select("host", "host_failure_rate", "host_rejected"),
        ["host"],
    ).withColumns(
        {"host_rejected": host_rejected, "kept": ~F.col("base_failed") & ~host_rejected}
    )
    return flatten_struct(result, "row")


def compute_host_verdicts(doc_metrics: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each host's counts, smoothed ``host_failure_rate`` and ``host_rejected`` flag."""
    host_counts = checkpoint(
        doc_metrics.filter(F.isnotnull("host"))
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), F.count_if("any_failed").alias("failures")
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate (alpha, beta) from the overdispersion of host failure rates (method of moments)."""
    documents = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    sums = map(F.sum, (documents, documents**2, failures, failures**2 / documents))
    n_hosts, n_docs, docs_squared, n_failures, weighted_squares = host_counts.agg(
        F.count("*"), *sums
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if not n_hosts:
        return min_strength / 2, min_strength / 2
    mean = n_failures / n_docs
    max_excess = mean * (1 - mean) * (n_docs - docs_squared / n_docs - (n_hosts - 1))
    excess = weighted_squares - n_docs * mean**2 - mean * (1 - mean) * (n_hosts - 1)
    strength = (
        max_excess / excess - 1 if max_excess > 0 and excess > 0 else max_strength
    )
    strength = round(min(max(strength, min_strength), max_strength), 3)
    return mean * strength, (1 - mean) * strength
