"""Decode the encoded parts of a text, while tracking their offsets in the source.

Every layer is a string. Bytes that are not valid UTF-8 are kept as surrogate escapes, so that a
later decoder can still recover them.

Compressed data can expand to any size, so it is emitted as a series of overlapping *windows*, each
a layer. A window boundary may split a nested compressed stream, which cannot be decompressed from
the middle. A truncated layer therefore has a *continuation* (``Sequel``), from which the rest of
such a stream is read.
"""

import binascii
import bz2
import codecs
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from typing import NamedTuple
from urllib.parse import unquote_plus

import zstandard

# The capture groups match a repeatedly escaped escape character, so that it is decoded in one step
# instead of one layer per repetition.
PERCENT_ESCAPES = re.compile(
    r"%(25)++|%[0-7][0-9A-Fa-f]|%[89A-Fa-f][0-9A-Fa-f](?:%[89A-Fa-f][0-9A-Fa-f])*"
    # Form encoding writes a space as "+", which is also a base64 digit unless next to ":" or "=".
    r"|\+(?<!\+\+)\+*+(?=%3[ADad])|\+(?<=%3[ADad]\+)\+*"
)
UNICODE_ESCAPES = re.compile(
    r"&(amp;|#38;|#x26;)++|\\(x5[Cc]|u005[Cc])++"
    r"|\\(?:u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|u\{[0-9A-Fa-f]{1,6}\}|x[0-9A-Fa-f]{2}|[\\/\"'nrt])"
    r"|%u[0-9A-Fa-f]{4}"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,10});"
    # Invisible characters, then Unicode variants of ASCII: spaces, full-width and mathematical.
    r"|[\x00\xAD\u200B-\u200D\u2060\uFEFF]+"
    r"|[\xA0\u3000\uFF01-\uFF5E\U0001D400-\U0001D7FF]"
)
CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
MAX_ESCAPE_LENGTH = 12

# A plain word, a space and a letter. No decoding puts that space inside a secret or a base64 run.
SPLIT_POINT_PATTERN = re.compile(r" [^\W\d_]++[.,]? (?=[^\W\d_])")
SEGMENT_CHARS = 1000

# Standard or URL-safe base64, long enough for the shortest secret, and optionally line-wrapped.
BASE64_RUNS = re.compile(
    r"(?<![\w+/-])[\w+/-]{19,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+={0,2}", re.ASCII
)
BASE64_DIGITS = re.compile(r"[\w+/\r\n-]*", re.ASCII)
TRAILING_NEWLINE = re.compile(r"\r?\n?\Z")
TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")

# Magic bytes of each compression format.
COMPRESSION_SIGNATURES = re.compile(
    rb"(?P<gzip>\x1F\x8B\x08)|(?P<zlib>\x78[\x01\x5E\x9C\xDA])|(?P<bzip2>BZh[1-9])"
    rb"|(?P<xz>\xFD7zXZ\x00)|(?P<zstd>\x28\xB5\x2F\xFD)"
)
INPUT_CHUNK_BYTES = 64
BLOCK_BYTES = 1 << 16
WINDOW_CHARS = 1 << 20
OVERLAP_CHARS = 1 << 17
# A secret can contain any number of spaces, so a long run counts as one towards the overlap.
LONG_SPACE_RUNS = re.compile(r" (?<!  ) {256,}")

UNDECODABLE_BYTES = re.compile(r"[\uDC80-\uDCFF]")
# Text embedded in binary data, if it is long enough for the shortest secret.
READABLE_RUNS = re.compile(r"[^\uDC80-\uDCFF]{14,}")


class SpanMapping(NamedTuple):
    """Maps a span of a layer to the span of its parent that it was decoded from."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True, eq=False)
class Trace:
    """The provenance of a layer. Text not covered by ``pieces`` was copied from the parent.

    ``extent`` is the whole layer's span in the outermost text. A trace holds no text, so layers
    can be garbage collected.
    """

    length: int
    extent: tuple[int, int]
    depth: int = 0
    encoding: str | None = None
    parent: "Trace | None" = None
    pieces: Sequence[SpanMapping] = ()

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this layer to the span of the outermost text it was decoded from."""
        trace = self
        while trace.parent is not None:
            if (start, end) == (0, trace.length):
                return trace.extent
            (start, end), trace = (
                _map_to_source_span(trace.pieces, start, end),
                trace.parent,
            )
        return start, end

    def path(self) -> tuple[str, ...]:
        """Return the chain of encodings that leads to this layer, outermost first."""
        trace, encodings = self, []
        while trace is not None:
            encodings.append(trace.encoding)
            trace = trace.parent
        return tuple(filter(None, reversed(encodings)))


class Sequel(NamedTuple):
    """A layer's continuation: ``read`` yields the blocks that follow the end of ``window``."""

    read: Callable[[], Iterator[str]]
    window: object

    def through(
        self, decode: Callable[[Iterable[str]], Iterator[str]], pending: str
    ) -> "Sequel":
        """Return the decoded continuation, starting with the layer's undecoded ``pending`` tail."""
        return Sequel(lambda: decode(chain([pending], self.read())), self.window)


class Layer(NamedTuple):
    text: str
    trace: Trace
    sequel: Sequel | None = None

    @staticmethod
    def outermost(text: str) -> "Layer":
        return Layer(text, Trace(len(text), (0, len(text))))

    def below(
        self,
        encoding: str | None,
        text: str,
        spans: Sequence[SpanMapping],
        sequel: Sequel | None,
    ) -> "Layer":
        extent = (
            self.trace.origin(*_map_to_source_span(spans, 0, len(text)))
            if text
            else (0, 0)
        )
        depth = self.trace.depth + bool(encoding)
        return Layer(
            text, Trace(len(text), extent, depth, encoding, self.trace, spans), sequel
        )

    def child(
        self,
        encoding: str,
        text: str,
        start: int,
        end: int,
        sequel: Sequel | None = None,
    ) -> "Layer":
        """Create a child layer whose entire text maps to a single span of this layer."""
        return self.below(
            encoding, text, [SpanMapping(0, len(text), start, end)], sequel
        )

    def sequel_after(self, end: int) -> Sequel | None:
        return self.sequel if end == len(self.text) else None


@dataclass(frozen=True)
class EscapeDecoder:
    encoding: str
    pattern: re.Pattern
    decode: Callable[[str], str]

    def layers(self, layer: Layer) -> Iterator[Layer]:
        """Yield each segment with escapes, decoded in place, as a secret may be partly escaped."""
        if not self.pattern.search(layer.text):
            return
        for start, end in _iter_decodable_spans(layer.text):
            sequel = layer.sequel_after(end)
            text, spans, pending = self._decoded(
                layer.text, start, end, goes_on=bool(sequel)
            )
            if len(spans) > 1:
                sequel = sequel and sequel.through(self._decoded_blocks, pending)
                yield layer.below(self.encoding, text, spans, sequel)

    def _decoded(
        self, text: str, position: int, end: int, goes_on: bool
    ) -> tuple[str, list, str]:
        """Return a decoded segment, its span mappings, and any deferred, possibly partial tail."""
        parts = []
        spans = [SpanMapping(0, 0, position, position)]
        limit = end - MAX_ESCAPE_LENGTH if goes_on else end
        for escape in self.pattern.finditer(text, position, end):
            if escape.start() >= limit:
                break
            decoded = escape[0][0] if escape.lastindex else self.decode(escape[0])
            parts += [text[position : escape.start()], decoded]
            start = spans[-1].end + len(parts[-2])
            spans.append(SpanMapping(start, start + len(decoded), *escape.span()))
            position = escape.end()
        limit = max(position, limit)
        return "".join([*parts, text[position:limit]]), spans, text[limit:end]

    def _decoded_blocks(self, blocks: Iterable[str]) -> Iterator[str]:
        pending = ""
        for block in blocks:
            text, _, pending = self._decoded(
                pending + block, 0, len(pending) + len(block), goes_on=True
            )
            yield text
        yield self._decoded(pending, 0, len(pending), goes_on=False)[0]


def decode_child_layers(layer: Layer) -> Iterator[Layer]:
    """Yield the layers from one decoding step, except decompression. None exceeds ``layer`` in length."""
    if layer.trace.parent is not None and UNDECODABLE_BYTES.search(layer.text):
        for run in READABLE_RUNS.finditer(layer.text):
            spans = [SpanMapping(0, 0, run.start(), run.start())]
            yield layer.below(None, run[0], spans, layer.sequel_after(run.end()))
        return
    for decoder in ESCAPE_DECODERS:
        yield from decoder.layers(layer)
    for run in BASE64_RUNS.finditer(layer.text):
        digits = run[0].translate(TO_STANDARD_BASE64)
        has_more = layer.sequel and TRAILING_NEWLINE.match(layer.text, run.end())
        # The run may be prefixed with unrelated characters, so try all four base64 alignments.
        for aligned in (digits[offset:] for offset in range(4)):
            cutoff = len(aligned) // 4 * 4 if has_more else len(aligned)
            sequel = (
                layer.sequel.through(_decode_base64_blocks, aligned[cutoff:])
                if has_more
                else None
            )
            yield layer.child(
                "base64", _decode_base64(aligned[:cutoff]), *run.span(), sequel
            )


def decompress(layer: Layer) -> Iterator[Layer]:
    """Lazily yield the windows of each compressed stream that starts in a decoded layer."""
    if layer.trace.parent is None:
        return
    content = _to_bytes(layer.text)
    start = 0
    byte_offset = 0
    for match in COMPRESSION_SIGNATURES.finditer(content):
        kind, stream, span = match.lastgroup, memoryview(content)[match.start() :], None
        for text, sequel in _iter_windows(
            partial(_decompress_text, kind, stream, layer.sequel)
        ):
            if span is None:
                start += len(_to_text(content[byte_offset : match.start()]))
                byte_offset = match.start()
                consumed = sum(size for _, size in _decompress_blocks(kind, [stream]))
                span = start, min(
                    start + len(_to_text(stream[:consumed])), len(layer.text)
                )
            yield layer.child(kind, text, *span, sequel)


def _map_to_source_span(
    spans: Sequence[SpanMapping], start: int, end: int
) -> tuple[int, int]:
    def map_position(position: int) -> tuple[int, int]:
        span = spans[bisect_right(spans, position, key=lambda s: s.start) - 1]
        if position < span.end:
            return span.source_start, span.source_end
        source_position = span.source_end + position - span.end
        return source_position, source_position + 1

    return map_position(start)[0], map_position(end - 1)[1]


def _to_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def _to_text(content: bytes | memoryview) -> str:
    return str(content, errors="surrogateescape")


def _decode_base64(digits: str) -> str:
    trimmed = digits[:-1] if len(digits) % 4 == 1 else digits
    return _to_text(binascii.a2b_base64(trimmed + "=" * (-len(trimmed) % 4)))


def _decode_base64_blocks(blocks: Iterable[str]) -> Iterator[str]:
    """Incrementally decode the leading run of base64 digits in a stream of blocks."""
    digits = ""
    for block in blocks:
        run = BASE64_DIGITS.match(block)[0]
        digits += run.translate(TO_STANDARD_BASE64)
        if run != block:
            break
        cutoff = len(digits) // 4 * 4
        yield _decode_base64(digits[:cutoff])
        digits = digits[cutoff:]
    yield _decode_base64(digits)


def _iter_decodable_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield independently decodable spans, so that deep nesting does not copy the whole text."""
    start = 0
    while split_point := SPLIT_POINT_PATTERN.search(text, start + SEGMENT_CHARS):
        yield start, split_point.end()
        start = split_point.end()
    yield start, len(text)


def _decode_percent_escapes(escapes: str) -> str:
    return unquote_plus(escapes, errors="surrogateescape")


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] not in "\\%&":
        normalized = unicodedata.normalize("NFKC", escape)
        return normalized if normalized.isprintable() else ""
    if len(escape) == 2:
        return CONTROL_ESCAPES.get(escape[1], escape[1])
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[1] == "x":
        return _decode_percent_escapes("%" + escape[2:])
    code_point = int(escape[2:].strip("{}"), 16)
    return (
        "\ufffd"
        if 0xD800 <= code_point < 0xE000 or code_point > 0x10FFFF
        else chr(code_point)
    )


ESCAPE_DECODERS = (
    EscapeDecoder("url", PERCENT_ESCAPES, _decode_percent_escapes),
    EscapeDecoder("unicode", UNICODE_ESCAPES, _decode_unicode_escape),
)


def _iter_windows(
    read: Callable[[], Iterator[str]],
) -> Iterator[tuple[str, Sequel | None]]:
    """Yield overlapping windows of a text. Continuations re-read the text to avoid buffering."""

    def read_from(start_block: int) -> Iterator[str]:
        return islice(read(), start_block, None)

    window = ""
    for block_index, block in enumerate(read()):
        if len(window) >= WINDOW_CHARS:
            yield window, Sequel(partial(read_from, block_index), object())
            window = LONG_SPACE_RUNS.sub(" ", window)[-OVERLAP_CHARS:]
        window += block
    if window:
        yield window, None


def _decompress_text(
    kind: str, content: memoryview, sequel: Sequel | None
) -> Iterator[str]:
    remaining = map(_to_bytes, sequel.read() if sequel else ())
    blocks = (
        block for block, _ in _decompress_blocks(kind, chain([content], remaining))
    )
    return codecs.iterdecode(blocks, "utf-8", "surrogateescape")


def _decompress_blocks(
    kind: str, parts: Iterable[bytes | memoryview]
) -> Iterator[tuple[bytes, int]]:
    """Yield each readable block of a possibly corrupt stream, with the input bytes consumed."""
    decompressor = {
        "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
        "zlib": zlib.decompressobj,
        "bzip2": bz2.BZ2Decompressor,
        "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
        "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    }[kind]()
    # The other formats need no output limit: one input chunk expands to a few megabytes at most.
    limit = (BLOCK_BYTES,) if kind in ("bzip2", "xz") else ()
    for part in parts:
        for chunk in (
            part[i : i + INPUT_CHUNK_BYTES]
            for i in range(0, len(part), INPUT_CHUNK_BYTES)
        ):
            while True:
                try:
                    block = decompressor.decompress(chunk, *limit)
                except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
                    yield b"", len(chunk)
                    return
                yield block, len(chunk) - len(decompressor.unused_data)
                if decompressor.eof:
                    return
                if not (limit and block):
                    break
                chunk = b""
