"""Pack integer columns into one binary value, for shuffles with one entry per token.

A packed entry takes three to five bytes, compared with about thirty as a Spark row.
"""

import struct
from typing import NamedTuple

import numpy as np
import zstandard

# Values this large, such as hashes, are stored separately so they do not widen the whole column.
WIDE_THRESHOLD = 2**32 - 1


class PackedBuffer(NamedTuple):
    """Values of ``width`` bytes in ``blocks``. Part i spans ``offsets[i]:offsets[i + 1]``."""

    blocks: list[np.ndarray]
    width: int
    offsets: list[int]


def pack(sorted_column: np.ndarray, *other_columns: np.ndarray) -> bytes:
    """Compress integer columns of equal length. The first is delta-encoded and should be sorted."""
    return pack_parts([0, len(sorted_column)], sorted_column, *other_columns)[0]


def pack_parts(
    offsets: list[int], sorted_column: np.ndarray, *other_columns: np.ndarray
) -> list[bytes]:
    """Pack the rows between consecutive offsets. Much cheaper than ``pack`` for small parts."""
    deltas = sorted_column.astype(np.uint64)
    part_starts = offsets[1:-1]
    deltas[1:] -= deltas[:-1].copy()
    deltas[part_starts] = sorted_column[part_starts]
    buffers = [
        buf
        for column in (deltas, *other_columns)
        for buf in _split_by_width(column, offsets)
    ]
    context = zstandard.ZstdCompressor(level=1)
    results = []
    for part in range(len(offsets) - 1):
        slices = [
            (blocks, width, *bounds[part : part + 2])
            for blocks, width, bounds in buffers
        ]
        packed = [
            bytes([len(slices)]),
            *(struct.pack("<IB", b - a, width) for _, width, a, b in slices),
        ]
        compressor = context.compressobj(
            sum((b - a) * width for _, width, a, b in slices)
        )
        for blocks, _, start, end in slices:
            for block in blocks:
                packed.append(compressor.compress(block[start:end]))
                packed.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        results.append(b"".join([*packed, compressor.flush()]))
    return results


def unpack(packed: bytes) -> np.ndarray:
    """Decompress packed columns into an int64 array with one row per column."""
    header_end = 1 + 5 * packed[0]
    remaining = np.frombuffer(zstandard.decompress(packed[header_end:]), np.uint8)
    shapes = list(struct.iter_unpack("<IB", packed[1:header_end]))

    def read_values(length: int, width: int) -> np.ndarray:
        nonlocal remaining
        raw_bytes, remaining = remaining[: length * width], remaining[length * width :]
        if width == 8:
            return raw_bytes.view("<i8")
        values = np.zeros(length, np.uint32)
        for plane in raw_bytes.reshape(width, length)[::-1]:
            values <<= 8
            values |= plane
        return values

    columns = np.empty((len(shapes) // 2, shapes[0][0]), np.int64)
    for column, narrow_shape, wide_shape in zip(
        columns, shapes[::2], shapes[1::2], strict=True
    ):
        narrow = read_values(*narrow_shape)
        if wide_shape[1]:
            column[:] = narrow - 1
            column[(narrow == 0).nonzero()] = read_values(*wide_shape)
        else:
            column[:] = narrow
    np.cumsum(columns[0], out=columns[0])
    return columns


def _split_by_width(
    column: np.ndarray, offsets: list[int]
) -> tuple[PackedBuffer, PackedBuffer]:
    """Split a column into narrow and wide buffers.

    If there are wide values, each leaves a 0 sentinel in the narrow buffer, and the narrow values
    are incremented by 1.
    """
    column = column.view(f"u{column.itemsize}")
    wide = PackedBuffer([], 0, [0] * len(offsets))
    narrow, max_value = column.astype(np.uint32), int(column.max(initial=0))
    if max_value >= WIDE_THRESHOLD:
        (wide_idx,) = (column >= WIDE_THRESHOLD).nonzero()
        narrow += 1
        narrow[wide_idx] = 0
        max_value = int(narrow.max())
        wide = PackedBuffer(
            [column.take(wide_idx).astype("<u8")],
            8,
            wide_idx.searchsorted(offsets).tolist(),
        )
    # Bytes of equal significance are similar, so each byte plane is entropy-coded separately.
    # This would gain little for wide values, which are hashes or fractions.
    planes = [
        (narrow >> shift).astype(np.uint8)
        for shift in range(0, max_value.bit_length(), 8)
    ]
    return PackedBuffer(planes, len(planes), offsets), wide
