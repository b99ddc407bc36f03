"""Sparse suffix arrays for exact detection of all duplicate fixed-length windows.

A window's *anchor* (its minimizer) is the position of its 16-byte substring with the smallest hash.
Identical windows have their anchor at the same offset, and adjacent windows usually share one. Only
suffixes that start at anchors therefore need sorting: about one in 18 for 50-byte windows.

Each entry stores the bytes of all windows anchored at it, so an array can be sorted, scanned and
merged without access to the source texts. For windows of ``length`` bytes, the key layout is::

    | suffix: length | preceding text: length - 16 | min lead | max lead |

A *lead* is the distance from a window's start to the anchor. Bytes outside the entry's windows are
zeroed.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from vigilake.llm import arrays

ANCHOR_BYTES = 16
MAX_LENGTH = ANCHOR_BYTES + 255
# Column indices of ``Entries.places``. Periodic text produces runs of identical entries. Only the
# first of each run is stored, and STRETCH is the distance to the last.
DOC, DIGEST, POSITION, STRETCH = range(4)
_LEAST_LEAD, _MOST_LEAD = -2, -1

# Windows per chunk. Small enough that the hashes fit in CPU cache and leave bits for positions.
_STRIDE = 1 << 16
_POSITION_BITS = np.uint64(17)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class Entries(NamedTuple):
    keys: np.ndarray
    places: np.ndarray

    @property
    def size(self) -> int:
        return len(self.keys)

    def take(self, indices: np.ndarray) -> "Entries":
        return Entries(
            self.keys.take(indices, axis=0), self.places.take(indices, axis=0)
        )

    def where(self, mask: np.ndarray) -> "Entries":
        return self if mask.all() else self.take(np.flatnonzero(mask))


def key_width(length: int) -> int:
    return 2 * length - ANCHOR_BYTES + 2


def concatenate(parts: Sequence[Entries]) -> Entries:
    return Entries(*map(np.concatenate, zip(*parts)))


def extract_entries(
    data: np.ndarray, offsets: np.ndarray, doc_keys: np.ndarray, length: int
) -> Iterator[Entries]:
    """Yield the entries of concatenated texts. ``doc_keys`` has one (id, digest) row per text."""
    padded = np.pad(data, length)
    context_len = length - ANCHOR_BYTES
    leads = np.arange(context_len + 1)[:, None]
    suffix_masks = (np.arange(length) < length - leads) * np.uint8(255)
    context_masks = (np.arange(context_len) >= context_len - leads) * np.uint8(255)
    windows = sliding_window_view(padded, length)

    for chunk_start in range(0, len(data) - length + 1, _STRIDE):
        window_anchors = _anchor_positions(
            data[chunk_start : chunk_start + _STRIDE + length - 1], length
        )
        runs = arrays.run_offsets(window_anchors)
        anchors = chunk_start + window_anchors[runs[:-1]]
        doc_idx = np.searchsorted(offsets, anchors, "right") - 1
        max_lead = anchors - np.maximum(chunk_start + runs[:-1], offsets[doc_idx])
        min_lead = anchors - np.minimum(
            chunk_start + runs[1:] - 1, offsets[doc_idx + 1] - length
        )
        anchors, doc_idx, min_lead, max_lead = (
            x[min_lead <= max_lead] for x in (anchors, doc_idx, min_lead, max_lead)
        )

        keys = np.empty((len(anchors), key_width(length)), np.uint8)
        keys[:, :length] = windows[anchors + length] & suffix_masks[min_lead]
        keys[:, length:_LEAST_LEAD] = (
            windows[anchors + ANCHOR_BYTES, :context_len] & context_masks[max_lead]
        )
        keys[:, _LEAST_LEAD], keys[:, _MOST_LEAD] = min_lead, max_lead

        key_runs = arrays.run_offsets(_as_byte_strings(keys), doc_idx)
        first, last = key_runs[:-1], key_runs[1:] - 1
        positions = anchors[first] - offsets[doc_idx[first]]
        locations = [
            doc_keys[doc_idx[first]],
            positions,
            anchors[last] - anchors[first],
        ]
        yield Entries(keys.take(first, axis=0), np.column_stack(locations))


def window_counts(entries: Entries) -> np.ndarray:
    return (
        entries.keys[:, _MOST_LEAD].astype(np.int64) - entries.keys[:, _LEAST_LEAD] + 1
    )


def explode_windows(entries: Entries, length: int) -> Entries:
    """Expand to one entry per window, so that identical windows have identical keys."""
    counts = window_counts(entries)
    leads = arrays.concat_ranges(entries.keys[:, _LEAST_LEAD], counts)[:, None]
    keys, locations = entries.take(np.repeat(np.arange(entries.size), counts))
    context_len = length - ANCHOR_BYTES
    keys[:, :length] *= np.arange(length) < length - leads
    keys[:, length:_LEAST_LEAD] *= np.arange(context_len) >= context_len - leads
    keys[:, _LEAST_LEAD:] = leads
    return Entries(keys, locations)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each byte row, independent of the anchor selection hash."""
    hashes = np.zeros(len(rows), np.uint64)
    for word in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8").T:
        hashes = (hashes ^ word) * _HASH_MULTIPLIERS[1]
        hashes ^= hashes >> np.uint64(29)
    return (hashes * _HASH_MULTIPLIERS[0] >> np.uint64(8)).astype(np.int64)


def occurs_in_earlier_doc(rows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the byte rows that also occur in a document with a smaller id."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(rows).reshape(-1))]
    values = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return min_doc_ids[codes] < doc_ids


def suffix_array(*parts: Entries) -> Entries:
    """Return the entries sorted by suffix. Presorted parts are merged in linear time."""
    entries = concatenate(parts)
    return entries.take(np.argsort(_as_byte_strings(entries.keys), kind="stable"))


def merge_scan(level: Entries, batch: Entries) -> Entries:
    """Semi-join two suffix arrays, keeping ``level`` entries whose anchor bytes occur in ``batch``.

    No other entry can be part of a long match.
    """
    level_keys, batch_keys = (
        _as_byte_strings(entries.keys[:, :ANCHOR_BYTES]) for entries in (level, batch)
    )
    batch_keys = batch_keys[arrays.run_offsets(batch_keys)[:-1]]
    starts = np.searchsorted(level_keys, batch_keys)
    matched = np.flatnonzero(starts < len(level_keys))
    matched = matched[level_keys[starts[matched]] == batch_keys[matched]]
    counts = np.searchsorted(level_keys, batch_keys[matched], "right") - starts[matched]
    return level.take(arrays.concat_ranges(starts[matched], counts))


def find_long_matches(
    batch: Entries, candidates: Sequence[Entries], length: int
) -> tuple[np.ndarray, Entries]:
    """Match a batch's suffix array against itself and the sorted ``candidates`` from older levels.

    Returns the batch's spans whose windows occur in a document with a smaller id, and the batch
    with exact duplicates of earlier documents' entries removed.
    """
    combined = concatenate([batch, *candidates])
    is_duplicate = occurs_in_earlier_doc(combined.keys, combined.places[:, DOC])
    spans = [covered_spans(batch.where(is_duplicate[: batch.size]), length)]

    order = np.argsort(_as_byte_strings(combined.keys), kind="stable")
    order = order[~is_duplicate[order]]
    (keys, locations), is_new = combined.take(order), order < batch.size
    mismatches = keys[1:, : length + 1] != keys[:-1, : length + 1]
    mismatches[:, length] = True
    lcp = np.zeros(len(keys), np.int16)
    lcp[1:] = mismatches.argmax(axis=1)

    # The later a window starts, the longer the common prefix (LCP) its suffix must share with an
    # adjacent suffix.
    rows = np.arange(len(keys))
    for lead in range(length - ANCHOR_BYTES, -1, -1):
        matches_prev = lcp[rows] >= length - lead
        rows = rows[matches_prev | np.roll(matches_prev, -1)]
        lead_rows = rows[
            (keys[rows, _LEAST_LEAD] <= lead) & (lead <= keys[rows, _MOST_LEAD])
        ]
        parts = (
            keys[lead_rows, _LEAST_LEAD - lead : _LEAST_LEAD],
            keys[lead_rows, : length - lead],
        )
        is_match = (
            occurs_in_earlier_doc(np.hstack(parts), locations[lead_rows, DOC])
            & is_new[lead_rows]
        )
        spans.append(_build_spans(locations[lead_rows[is_match]], lead, lead, length))
    return np.concatenate(spans), batch.where(~is_duplicate[: batch.size])


def covered_spans(entries: Entries, length: int) -> np.ndarray:
    """Return the span covered by each entry's windows, as (id, digest, start, end) rows."""
    return _build_spans(
        entries.places,
        entries.keys[:, _LEAST_LEAD],
        entries.keys[:, _MOST_LEAD],
        length,
    )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping spans within each document."""
    spans = spans[np.lexsort((spans[:, DIGEST], spans[:, DOC]))]
    doc_offsets = arrays.run_offsets(spans[:, DOC], spans[:, DIGEST])
    shift = arrays.offsets_to_parent_indices(doc_offsets) << 32
    starts, ends = arrays.merge_intervals(spans[:, 2] + shift, spans[:, 3] + shift)
    return np.column_stack(
        [spans[doc_offsets[starts >> 32], :2], starts % 2**32, ends % 2**32]
    )


def _build_spans(locations: np.ndarray, min_lead, max_lead, length: int) -> np.ndarray:
    ends = locations[:, POSITION] + locations[:, STRETCH] + length - min_lead
    return np.column_stack(
        [locations[:, :POSITION], locations[:, POSITION] - max_lead, ends]
    )


def _anchor_positions(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor position of each window of ``data``, choosing the leftmost on ties."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIERS[0]
    hashes = ((words[:-8] >> np.uint64(31)) + words[8:]) * _HASH_MULTIPLIERS[1]
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    n_candidates = length - ANCHOR_BYTES + 1
    while step := min(covered, n_candidates - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.view(np.int64) & (1 << int(_POSITION_BITS)) - 1


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]
