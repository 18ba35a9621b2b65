"""Column expressions for arrays of zero-based, half-open (start, end) spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_spans(spans_col: str) -> Column:
    """Merge overlapping and adjacent spans into a minimal sorted array of spans."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted separately, a gap occurs where a start exceeds the prior end.
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda s, e: F.struct(s.alias("start"), e.alias("end")),
        )

    bounds = F.struct(
        F.sort_array(F.col(spans_col)["start"]).alias("starts"),
        F.sort_array(F.col(spans_col)["end"]).alias("ends"),
    )
    return _evaluate_once(bounds, merge)


def total_span_length(spans_col: str) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )


def extract_span_bytes(content: Column, spans_col: str) -> Column:
    """Return the slice of a binary value covered by each span."""

    def extract_slices(data: Column) -> Column:
        starts = F.col(spans_col)["start"]
        ends = F.col(spans_col)["end"]
        return F.zip_with(starts, ends, lambda s, e: F.substring(data, s + 1, e - s))

    return _evaluate_once(content, extract_slices)


def remove_span_bytes(content: Column, spans_col: str) -> Column:
    """Remove the spans from a binary value. The spans must already be merged."""

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(F.col(spans_col)["end"], 0)
        ends = F.array_append(F.col(spans_col)["start"], F.length(data))
        gaps = F.zip_with(starts, ends, lambda s, e: F.substring(data, s + 1, e - s))
        # array_join only accepts strings. The casts preserve all bytes, even invalid UTF-8.
        return F.array_join(gaps.cast("array<string>"), "").cast("binary")

    return _evaluate_once(content, concat_gaps)


def _evaluate_once(value: Column, func) -> Column:
    """Apply ``func`` to ``value`` bound as a variable, so Spark doesn't recompute it per call."""
    return F.transform(F.array(value), func)[0]
