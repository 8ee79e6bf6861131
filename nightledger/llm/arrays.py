"""NumPy and Arrow helpers for ragged arrays: variable-length rows stored in a flat buffer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)

# The mask at index n keeps the first n bytes of a little-endian 64-bit word.
LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate one range per row, defined by ``starts``, ``lengths`` and ``step``."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of elements that differ from the previous one. The first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of rows totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each variable-length byte slice."""
    words = sliding_uint64(data)
    first_words = words[starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix(first_words + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    long_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_indices] - 1) // 8
    offsets = lengths_to_offsets(tail_counts)
    byte_offsets = expand_ranges(8, tail_counts, step=8)
    tail_words = words[np.repeat(starts[long_indices], tail_counts) + byte_offsets]
    tail_words[offsets[1:] - 1] &= LEADING_BYTE_MASKS[
        lengths[long_indices] - 8 * tail_counts
    ]
    tail_words = mix(tail_words + byte_offsets.view(np.uint64) * _FIRST_FACTOR)
    hashes[long_indices] = mix(
        hashes[long_indices] + np.add.reduceat(tail_words, offsets[:-1])
    )
    return hashes


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per row. ``offsets`` are in ``data`` elements."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, treating null lists as empty."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
