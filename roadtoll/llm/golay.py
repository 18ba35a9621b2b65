"""Generate blocking keys for fuzzy matching of 64-bit fingerprints, using the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of
its 4,096 codewords. Decoding a word and all of its one-bit neighbours yields one or six codewords.

- Words up to two bits apart have a common neighbour, so they share one of those codewords.
- Words one bit apart each have the other's nearest codeword in their set. Both sets contain the
  lower of the two, so at this distance codewords greater than a word's nearest can be dropped.

A fingerprint is split into three segments. By the pigeonhole principle, however the differing bits
are distributed, some segments have few enough of them to share a codeword. A blocking key combines
the codeword indices of those segments.
"""

from collections.abc import Iterator

import numpy as np

from roadtoll.llm.arrays import chain_hashes, find_run_starts

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, CHECK_BITS = 23, 11

# The (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Tolerance patterns by Hamming distance: the number of differing bits a key allows in each segment.
# The patterns and their rotations cover every distribution of that many bits across the segments.
# A tolerance of None excludes the segment from the key.
TOLERANCES = {
    0: ((0, 0, 0),),
    1: ((1, 0, 0),),
    2: ((2, 0, 0), (1, 1, 0)),
    3: ((1, 1, 1), (0, 1, None), (0, None, 1)),
    4: ((2, 1, 1), (0, 2, None), (0, None, 1)),
    5: ((2, 2, None),),
}


def get_key_tolerances(max_distance: int) -> list[tuple]:
    """Return the tolerance patterns needed to match fingerprints within ``max_distance`` bits."""
    if max_distance not in TOLERANCES:
        raise ValueError(f"The distance must be from 0 to {max(TOLERANCES)} bits.")
    patterns = TOLERANCES[max_distance]
    return list(
        dict.fromkeys(
            pattern[shift:] + pattern[:shift]
            for pattern in patterns
            for shift in range(3)
        )
    )


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial, which is zero for codewords."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_syndrome_table() -> np.ndarray:
    """Return the 2,048 error patterns of up to three bits, indexed by syndrome."""
    errors = np.unique(
        BIT_FLIP_MASKS[:, None, None] | BIT_FLIP_MASKS[:, None] | BIT_FLIP_MASKS
    )
    return errors[np.argsort(compute_syndromes(errors))]


BIT_FLIP_MASKS = np.array([0, *(1 << bit for bit in range(WORD_BITS))])
SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray, tolerance: int) -> np.ndarray:
    """Return six codeword indices per word, padded with -1.

    Words up to ``tolerance`` bits apart share at least one index.
    """
    neighbours = words[:, None] ^ BIT_FLIP_MASKS
    indices = (
        neighbours
        ^ SYNDROME_TABLE[
            compute_syndromes(words)[:, None] ^ compute_syndromes(BIT_FLIP_MASKS)
        ]
    ) >> CHECK_BITS
    if tolerance == 1:
        indices = np.minimum(indices, indices[:, :1])
    indices.sort(axis=1)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices, axis=1)[:, -6:]


def generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprint indices and their blocking keys.

    Fingerprints within ``max_distance`` bits share at least one key. At distance 4, a fingerprint
    has about 120 keys, each of which constrains at least 33 bits.
    """
    parts = list(_iter_keys_by_tolerance(fingerprints, max_distance))
    indices, keys = (np.concatenate(column) for column in zip(*parts, strict=True))
    # Deduplicate, since patterns over the same segments can produce the same key.
    order = np.lexsort((keys, indices))
    indices, keys = indices[order], keys[order]
    run_starts = find_run_starts(indices, keys)
    return indices[run_starts], keys[run_starts].view(np.int64)


def _iter_keys_by_tolerance(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple]:
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    candidates = [
        (
            segment[:, None],
            find_nearby_codewords(segment, 1),
            find_nearby_codewords(segment, 2),
        )
        for segment in segments
    ]
    for pattern in get_key_tolerances(max_distance):
        indices = np.arange(len(fingerprints))
        keys = np.zeros(len(fingerprints), np.uint64)
        for segment_index, tolerance in enumerate(pattern):
            if tolerance is not None:
                values = candidates[segment_index][tolerance][indices]
                rows, columns = np.nonzero(values >= 0)
                tag = (1 + 2 * segment_index + (tolerance > 0)) << WORD_BITS
                key_part = (values[rows, columns] | tag).astype(np.uint64)
                indices = indices[rows]
                keys = chain_hashes(keys[rows], key_part)
        yield indices, keys
