"""Exact text statistics used by quality rules and quality models."""

import numpy as np

from roadtoll.llm.arrays import factorize, segment_sum
from roadtoll.llm.texts import Texts, Words, byte_class

REPEAT_WINDOW_WORDS = 8

# The leading UTF-8 byte of any non-whitespace character.
WORD_CHARACTERS = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
SYMBOLS = byte_class(rb"[#*$%&|<>]")
NON_NEWLINE_BYTES = byte_class(rb"[^\n]")

MEASURE_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the ``MEASURE_SCHEMA`` fields for each text."""
    words = texts.words()
    return {
        "n_words": words.counts,
        "word_chars": texts.count(WORD_CHARACTERS),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts.words(NON_NEWLINE_BYTES), words),
        "n_repeat_words": _count_repeated_window_words(words),
    }


def _count_duplicate_lines(lines: Words, words: Words) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of that text."""
    words_before = np.searchsorted(words.edges[::2], lines.edges)
    has_word = words_before[1::2] > words_before[::2]
    keys = np.sort((lines.owners << 32 | lines.ids())[has_word])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(lines.counts)
    )


def _count_repeated_window_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated windows, using prefix doubling for exact window ids."""
    ids = factorize(words.owners << 32 | words.ids())
    width = 1
    while width < REPEAT_WINDOW_WORDS:
        step = min(width, REPEAT_WINDOW_WORDS - width)
        ids = factorize(ids[:-step] << 32 | ids[step:])
        width = width + step
    # A window that crosses a text boundary contains ids from both texts, so it is always unique.
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        covered[starts + offset] = True
    return segment_sum(covered, words.offsets)
