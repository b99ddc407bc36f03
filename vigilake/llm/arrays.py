"""Executor-side helpers for processing Arrow columns as flat NumPy arrays with offsets."""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Target bytes of text that a task processes at a time. Longer documents are never split.
BLOCK_BYTES = 6 << 20
WHITE_SPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. An empty word terminates each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat elements and offsets of a list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and offsets measured in elements."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of values delimited by ``offsets``. Empty runs sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into balanced slices, each with total weight up to ``limit`` plus its last row."""
    prefix_sums = lengths_to_offsets(weights)
    thresholds = np.linspace(
        0, prefix_sums[-1], prefix_sums[-1] // limit + 1, endpoint=False
    )
    boundaries = np.unique([*np.searchsorted(prefix_sums, thresholds), len(weights)])
    return itertools.starmap(slice, itertools.pairwise(boundaries.tolist()))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks of up to roughly ``target_bytes`` of ``text``."""
    for batch in batches:
        _, offsets = flatten_bytes(batch["text"])
        yield from (
            batch[row_slice]
            for row_slice in slice_by_weight(np.diff(offsets), target_bytes)
        )


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase A-Z and split on runs of ASCII ``separators``, which must include a space."""
    data, offsets = flatten_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    words_before = np.searchsorted(starts, offsets)
    lengths = np.insert(inclusive_ends - starts + 1, words_before[1:], 0)
    encoded = binary_array(
        data[in_word], lengths_to_offsets(lengths)
    ).dictionary_encode()
    word_offsets = words_before + np.arange(len(offsets))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)
