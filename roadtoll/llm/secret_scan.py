"""Detect credentials in text, including under nested URL, Unicode, base64 and compression layers.

A worklist holds the layers still to be scanned. Anything decodable in a layer is added to the
worklist, until no new layers are found. Findings are mapped back to offsets in the original text.
Each document is processed independently, so the scan needs no shuffle.

Compressed data is streamed in windows, so its size affects run time but not memory use.
"""

import math
import re
from collections import deque
from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.batches import (
    map_texts_to_struct,
    temp_column_name,
    with_struct_fields,
)
from roadtoll.llm.layers import Layer, Trace, decompress, decode_child_layers
from roadtoll.llm.texts import Texts

# Maps each kind of secret to (regex, capture group to check, minimum length of that group).
DETECTORS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
# Marks an encoded span that exceeded the expansion limit, so it could not be checked for secrets.
OPAQUE_KIND = "opaque"
FINDING_KINDS = (*DETECTORS, OPAQUE_KIND)

MIN_DECODE_BUDGET = 1 << 22

SECRET_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, layers: array<string>>>"
)


def find_secrets(
    docs: DataFrame, text_col: str = "text", max_expansion: int | None = None
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and enclosing ``layers`` of each finding.

    Spans cover the whole match and use zero-based, end-exclusive code point offsets. They are
    sorted by start, then by kind in ``FINDING_KINDS`` order. A plaintext secret has no layers, and
    one inside base64 or compressed data gets the span of the whole encoded run. Null or empty text
    has no findings. All rows are kept, and an existing ``secrets`` column is overwritten.

    Every layer is scanned in full by default. Set ``max_expansion`` to bound the time spent on
    malicious input. A text may then decode to that multiple of its length or about four million
    characters, whichever is larger. Anything beyond that is reported with the kind ``opaque``.
    """

    def scan_batch(texts: Texts) -> dict[str, list]:
        return {"secrets": [scan_text(text, max_expansion) for text in texts.decoded()]}

    return with_struct_fields(
        docs, map_texts_to_struct(scan_batch, text_col, SECRET_SCHEMA)
    )


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    mask: str = "[REDACTED]",
    max_expansion: int | None = None,
) -> DataFrame:
    """Replace each merged span that ``find_secrets`` reports with ``mask``. Nulls are preserved."""

    def redact(text: str) -> str | None:
        clean_parts, position = [], 0
        for _, start, end, _ in scan_text(text, max_expansion):
            if start > position or not clean_parts:
                clean_parts.append(text[position:start])
            position = max(position, end)
        return mask.join([*clean_parts, text[position:]]) if clean_parts else None

    def redact_batch(texts: Texts) -> dict[str, list]:
        return {"changed": [redact(text) for text in texts.decoded()]}

    redacted_col = temp_column_name("changed")
    docs = docs.withColumn(
        redacted_col,
        map_texts_to_struct(redact_batch, text_col, "changed string")["changed"],
    )
    return docs.withColumn(text_col, F.coalesce(redacted_col, text_col)).drop(
        redacted_col
    )


def scan_text(
    text: str, max_expansion: int | None = None
) -> list[tuple[str, int, int, tuple]]:
    """Return the findings in one text, each with the shortest decoding path that revealed it."""
    decode_budget = math.inf
    if max_expansion is not None:
        decode_budget = len(text) + max(MIN_DECODE_BUDGET, max_expansion * len(text))
    findings: dict[tuple[str, int, int], Trace] = {}
    visited = set()
    # Each frame holds a layer's key, its remaining decompressed windows, and the current worklist.
    stack = [(None, iter(()), deque([Layer.outermost(text)]))]
    while stack:
        _, windows, worklist = stack[-1]
        is_window = not worklist
        layer = next(windows, None) if is_window else worklist.popleft()
        if layer is None:
            stack.pop()
            continue
        trace = layer.trace
        content = layer.text.encode(errors="surrogateescape")
        # Layers with the same content and source extent are duplicates, unless their continuations
        # differ. A layer that matches one of its ancestors is a cycle regardless of continuation.
        layer_key = trace.extent, xxhash.xxh3_128_digest(content)
        dedup_key = layer_key, layer.sequel and layer.sequel.window
        if (
            not content
            or dedup_key in visited
            or any(layer_key == frame[0] for frame in stack)
        ):
            continue
        visited.add(dedup_key)
        if len(layer.text) > decode_budget:
            findings.setdefault((OPAQUE_KIND, *trace.extent), trace)
            if is_window:
                findings.setdefault((OPAQUE_KIND, *trace.parent.extent), trace.parent)
                stack.pop()
            continue
        decode_budget -= len(layer.text)
        for kind, start, end in _iter_detector_matches(layer.text):
            span = (kind, *trace.origin(start, end))
            findings[span] = min(
                findings.get(span, trace), trace, key=lambda t: t.depth
            )
        worklist.extend(decode_child_layers(layer))
        stack.append((layer_key, decompress(layer), deque()))
    spans = sorted(
        findings, key=lambda span: (span[1], FINDING_KINDS.index(span[0]), span[2])
    )
    return [(*span, findings[span].path()) for span in spans]


def _iter_detector_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in DETECTORS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, *match.span()
