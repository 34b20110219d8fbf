"""Vectorised NumPy helpers for accessing, tokenising and hashing the bytes of a chunk of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from starloom.llm.documents import ASCII_WHITESPACE

# Byte-to-class lookup tables. A token is a run of bytes of the same class; class 0 marks delimiters.
WORD_BYTE_CLASSES = bytes(chr(byte) not in ASCII_WHITESPACE for byte in range(256))
ALNUM_BYTE_CLASSES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALNUM_PUNCT_BYTE_CLASSES = bytes(
    WORD_BYTE_CLASSES[byte] + ALNUM_BYTE_CLASSES[byte] for byte in range(256)
)

# An odd multiplier with good bit dispersion: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """Token ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has tokens ``bounds[t]`` up to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token's bytes."""
        lengths = self.ends - self.starts
        uint64_windows = windows(np.pad(self.data, (0, 16)), "<u8")
        masks = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
        head = uint64_windows[self.starts] & masks[np.minimum(lengths, 8)]
        tail = uint64_windows[self.starts + 8] & masks[np.clip(lengths - 8, 0, 8)]
        long_indices = np.flatnonzero(lengths > 16)
        data = memoryview(self.data)
        spans = zip(
            self.starts[long_indices].tolist(), self.ends[long_indices].tolist()
        )
        tail[long_indices] = np.fromiter(
            (xxh64_intdigest(data[start:end]) for start, end in spans), np.uint64
        )
        return mix64(mix64(mix64(head) + lengths.astype(np.uint64)) + tail)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their start offsets, ending with the total length."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def tokenise(texts: pa.Array, class_table: bytes) -> Tokens:
    """Split non-null texts into tokens using a byte-to-class lookup table."""
    data, offsets = flatten_texts(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    return Tokens(
        data,
        boundaries[indices],
        boundaries[indices + 1],
        np.searchsorted(boundaries[indices], offsets),
    )


def windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view whose element ``i`` is the ``dtype`` value starting at byte ``i``."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * HASH_MULTIPLIER
    values ^= values >> 32
    values *= HASH_MULTIPLIER
    return values


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two smaller windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``length`` consecutive values."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ (left >> 29)) * HASH_MULTIPLIER + right

    return mix64(
        sliding_reduce(values.astype(np.uint64, copy=False), length, combine_hashes)
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for each ``i``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
