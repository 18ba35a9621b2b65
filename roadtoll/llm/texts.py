"""Vectorized operations on batches of a few hundred texts, avoiding per-byte and per-word loops."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from roadtoll.llm.arrays import sizes_to_offsets, sizes_to_segment_ids


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a character class to 1, others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class Texts:
    """UTF-8 texts in one buffer, each terminated by a line feed so that no word spans two texts."""

    def __init__(self, items: Sequence[bytes]):
        self.items = items
        self.data = b"\n".join([*items, b""])
        self.sizes = np.fromiter(map(len, items), np.int64, len(items))
        self.offsets = sizes_to_offsets(self.sizes + 1)

    def __len__(self) -> int:
        return len(self.items)

    def decoded(self) -> list[str]:
        """Decode the texts to strings, replacing invalid UTF-8 with U+FFFD."""
        return [item.decode(errors="replace") for item in self.items]

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return Texts([item.lower() for item in self.items])

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer's bytes that match a ``byte_class``."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``byte_class``."""
        mask = self.mask(class_table)
        offsets = self.offsets.tolist()
        spans = zip(offsets, offsets[1:], strict=False)
        return np.array(
            [np.count_nonzero(mask[start : end - 1]) for start, end in spans], np.int64
        )

    def words(self, class_table: bytes = NON_SPACE) -> "Words":
        """Tokenize into maximal runs of bytes in a ``byte_class``, which must exclude line feed."""
        boundaries = np.flatnonzero(np.diff(self.mask(class_table), prepend=False))
        return Words(
            self.data, boundaries, np.searchsorted(boundaries[::2], self.offsets)
        )


@dataclass(frozen=True)
class Words:
    """The flattened words of a text batch. Text i has words ``offsets[i]:offsets[i+1]``."""

    data: bytes
    edges: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return sizes_to_segment_ids(self.counts)

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.edges[1::2] - self.edges[::2]

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def to_arrow(self) -> pa.LargeBinaryArray:
        byte_offsets = np.append(self.edges, len(self.data))
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(),
            len(self.edges),
            [None, *map(pa.py_buffer, (byte_offsets, self.data))],
        )
        return words_and_gaps.take(np.arange(0, len(self.edges), 2))

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based ids, one per distinct word."""
        return self.to_arrow().dictionary_encode().indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word that is stable across tasks."""
        encoded = self.to_arrow().dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]
