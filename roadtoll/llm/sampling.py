"""Deterministic, size-bounded stratified sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.operators.small_tables import collect_at_most, create_literal_df

# A classifier has weights for every label, so more labels than this suggests the wrong column.
MAX_LABELS = 250

# The pre-filter oversamples by this factor to allow for sampling variance and approximate counts.
OVERSAMPLING_FACTOR = 1.5
SAMPLE_HASH_RANGE = 2**53


def sample_per_label(
    df: DataFrame, max_rows: int, max_labels: int = MAX_LABELS
) -> tuple[DataFrame, dict]:
    """Return a sample of at most ``max_rows`` rows per ``label``, and approximate label counts.

    Rows are selected by ``ticket``, a 64-bit hash, deduplicated on (label, ticket) and numbered
    from 1 in ``rank``. A pre-filter in the scan reduces each label to slightly over the limit, so
    no label is shuffled or sorted in full. Raises if there are more than ``max_labels`` labels.
    """
    if max_rows < 1:
        raise ValueError("A sample needs at least one row for each label.")
    counts_df = df.groupBy("label").agg(F.approx_count_distinct("ticket"))
    label_counts = dict(collect_at_most(counts_df, max_labels, "labels"))
    cutoffs = create_literal_df(
        df.sparkSession,
        [
            (label, SAMPLE_HASH_RANGE * (OVERSAMPLING_FACTOR * max_rows + 50) / count)
            for label, count in label_counts.items()
        ],
        f"label {df.schema['label'].dataType.simpleString()}, cutoff double",
    )
    sample_hash = F.pmod("ticket", F.lit(SAMPLE_HASH_RANGE))
    label_window = Window.partitionBy("label").orderBy(sample_hash, "ticket")
    sample = (
        df.join(F.broadcast(cutoffs), "label")
        .filter(sample_hash < F.col("cutoff"))
        .drop("cutoff")
        .dropDuplicates(["label", "ticket"])
        .withColumn("rank", F.row_number().over(label_window))
        .filter(F.col("rank") <= max_rows)
    )
    return sample, label_counts
