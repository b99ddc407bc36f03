"""A positional inverted index, with phrase search of one index against another.

An index is a table with one row per *segment* and term. A segment is a size-bounded block of
documents whose words are numbered consecutively, so even the most frequent term has short posting
lists and segments are searched independently. The empty term marks document boundaries, and its
row stores the document names. Positions are delta-encoded as gaps.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from vigilake.llm import arrays
from vigilake.llm.frames import materialize_to_scratch, text_or_empty
from vigilake.storage import files

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_CANDIDATE_BATCH_SIZE = 1 << 20
_NO_TERM = -1


def build_index(
    docs: DataFrame,
    name: Column,
    path: str | None = None,
    segment_bytes: int = arrays.BLOCK_BYTES,
) -> DataFrame:
    """Index every word of ``text`` and write the postings to a new ``path`` or to scratch space.

    Words are lowercased (ASCII only) and split on :data:`SEPARATORS`; null text has no words.
    Returns ``segment``, ``term``, ``gaps`` and, for the empty term, each document's ``name`` in
    ``names``.
    """

    def build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, block in enumerate(
            arrays.iter_text_blocks(batches, segment_bytes), first_segment
        ):
            terms, term_ids, _ = arrays.split_words(block["text"], SEPARATORS)
            positions = np.sort(
                term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
            ).astype("<i4")
            offsets = arrays.lengths_to_offsets(np.bincount(term_ids))
            gaps = np.diff(positions, prepend=np.int32(0))
            gaps[offsets[:-1]] = positions[offsets[:-1]]
            name_offsets = (np.arange(len(offsets)) > term_ids[-1]) * len(block)
            yield pa.record_batch(
                {
                    "segment": np.full(len(terms), segment),
                    "term": terms,
                    "gaps": arrays.binary_array(gaps, offsets),
                    "names": arrays.list_array(block["name"], name_offsets),
                }
            )

    named_docs = docs.select(name.alias("name"), text_or_empty().alias("text"))
    schema = f"segment long, term binary, gaps binary, names array<{named_docs.dtypes[0][1]}>"
    postings = named_docs.mapInArrow(build_postings, schema)
    if path is None:
        return materialize_to_scratch(postings)
    postings.write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(files.verbatim(path))


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``segment``, ``ordinal`` in that segment, ``name`` and ``n_words``."""

    def list_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps, offsets = _decode_gaps(batch["gaps"])
            row_indices = arrays.offsets_to_parent_indices(offsets)
            ordinals = np.arange(len(gaps)) - offsets[row_indices]
            columns = (
                batch["segment"].take(row_indices),
                ordinals,
                batch["names"].flatten(),
            )
            yield pa.record_batch(
                [*columns, gaps.astype(np.int64) - (ordinals > 0)], fields
            )

    fields = ["segment", "ordinal", "name", "n_words"]
    schema = f"segment long, ordinal long, name {_name_type(index)}, n_words long"
    return index.where("term = X''").mapInArrow(list_documents, schema)


def find_phrases(
    corpus: DataFrame, items: DataFrame, window: int = 13, slop: int = 0
) -> DataFrame:
    """Search the ``corpus`` index for word windows from the ``items`` index.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. It matches
    where its words occur in order with at most ``slop`` intervening words, and is ``exact`` if
    there are none. Returns the document's ``segment``, ``ordinal`` and ``name``, the ``item``,
    ``exact``, and the ``start`` and ``end`` word offsets. Overlapping or adjacent matches are
    merged if all their other columns are equal.

    The scan outputs only the posting lists of terms that occur in the items. Each pair of corpus
    segment and item segment is searched separately, so a task's work is bounded on both sides.
    """

    def search(table: pa.Table) -> pa.Table:
        return _search_segment(table.combine_chunks().to_batches()[0], window, slop)

    item_postings = items.toDF("item_segment", "term", "item_gaps", "items")
    joined_postings = corpus.join(item_postings, "term").drop("term")
    return joined_postings.groupBy("segment", "item_segment").applyInArrow(
        search,
        f"segment long, ordinal long, name {_name_type(corpus)}, item {_name_type(items)}, "
        "exact boolean, start long, end long",
    )


class _Postings(NamedTuple):
    """One segment's posting lists, as sorted integers packed as ``term_id << 32 | position``."""

    entries: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(cls, gap_lists: pa.Array) -> "_Postings":
        gaps, offsets = _decode_gaps(gap_lists)
        prefix_sums = arrays.lengths_to_offsets(gaps)
        bases = (np.arange(len(gap_lists)) << 32) - prefix_sums[offsets[:-1]]
        entries = prefix_sums[1:] + np.repeat(bases, np.diff(offsets))
        return cls(np.append(entries, len(gap_lists) << 32), offsets)

    def positions(self, term_id: int) -> np.ndarray:
        return self.entries[self.offsets[term_id] : self.offsets[term_id + 1]] % 2**32

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position >= its minimum, or a value past the end if none."""
        search_keys = (term_ids << 32) + np.clip(min_positions, 0, 2**31)
        return self.entries[np.searchsorted(self.entries, search_keys)] - (
            term_ids << 32
        )


def _search_segment(postings: pa.RecordBatch, window: int, slop: int) -> pa.Table:
    """Find phrase matches in one segment. A term's id is its row index in ``postings``."""
    corpus = _Postings.read(postings["gaps"])
    items = _Postings.read(postings["item_gaps"])
    boundary_term = int(postings["names"].value_lengths().to_numpy().argmax())
    doc_ends = corpus.positions(boundary_term)
    windows, item_ids, item_offsets = _distinct_windows(items, boundary_term, window)

    frequencies = np.where(windows == _NO_TERM, 2**31, np.diff(corpus.offsets)[windows])
    rarity_order = np.argsort(frequencies, axis=1, kind="stable")
    item_counts = np.diff(item_offsets)
    matches = [np.empty((0, 3), np.int64)]
    for batch in arrays.slice_by_weight(
        frequencies.min(axis=1) * item_counts * (slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        window_ids, starts = _intersect_postings(
            corpus, windows[batch], rarity_order[batch], slop
        )
        window_ids += batch.start
        ends, n_skipped = _match_in_order(corpus, windows, window_ids, starts)
        valid = (n_skipped <= slop) & (
            ends <= doc_ends[np.searchsorted(doc_ends, starts)]
        )
        window_ids = window_ids[valid]
        starts = starts[valid]
        ends = ends[valid]
        n_skipped = n_skipped[valid]
        match_ids = np.repeat(np.arange(len(window_ids)), item_counts[window_ids])
        matched_items = item_ids[
            arrays.concat_ranges(item_offsets[window_ids], item_counts[window_ids])
        ]
        matches.append(
            _merge_match_spans(
                matched_items * 2 + (n_skipped[match_ids] == 0),
                starts[match_ids],
                ends[match_ids],
            )
        )

    match_keys, starts, ends = _merge_match_spans(*np.concatenate(matches).T).T
    ordinals = np.searchsorted(doc_ends, starts)
    doc_starts = np.append(0, doc_ends + 1)[ordinals]
    return pa.table(
        {
            "segment": pa.repeat(postings["segment"][0], len(match_keys)),
            "ordinal": ordinals,
            "name": postings["names"].flatten().take(ordinals),
            "item": postings["items"].flatten().take(match_keys // 2),
            "exact": match_keys % 2 == 1,
            "start": starts - doc_starts,
            "end": ends - doc_starts,
        }
    )


def _distinct_windows(
    items: _Postings, boundary_term: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct windows whose terms all occur in the segment, and their source items."""
    item_ends = items.positions(boundary_term)
    words = np.full(item_ends[-1] + window, _NO_TERM)
    words[items.entries[:-1] % 2**32] = items.entries[:-1] >> 32
    item_lengths = np.diff(item_ends, prepend=-1) - 1
    window_counts = np.maximum(item_lengths - window + 1, item_lengths > 0)
    starts = arrays.concat_ranges(item_ends - item_lengths, window_counts)
    item_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    sizes = np.minimum(item_lengths, window)[item_ids]

    cumulative_missing = arrays.lengths_to_offsets(words == _NO_TERM)
    has_all_terms = cumulative_missing[starts + sizes] == cumulative_missing[starts]
    steps = np.arange(window)
    term_ids = np.where(
        steps < sizes[has_all_terms, None],
        words[starts[has_all_terms, None] + steps],
        _NO_TERM,
    )
    window_items = np.unique(
        np.column_stack([term_ids, item_ids[has_all_terms]]), axis=0
    )
    offsets = arrays.run_offsets(*window_items[:, :-1].T)
    return window_items[offsets[:-1], :-1], window_items[:, -1], offsets


def _intersect_postings(
    corpus: _Postings, windows: np.ndarray, rarity_order: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate window starts by intersecting offset-shifted posting lists, rarest first."""
    rarest_terms = windows[np.arange(len(windows)), rarity_order[:, 0]]
    counts = np.diff(corpus.offsets)[rarest_terms]
    window_ids = np.repeat(np.arange(len(windows)), counts)
    anchor_positions = (
        corpus.entries[arrays.concat_ranges(corpus.offsets[rarest_terms], counts)]
        % 2**32
    )
    starts = anchor_positions - rarity_order[window_ids, 0]
    for offsets in rarity_order.T[1:]:
        term_ids = windows[window_ids, offsets[window_ids]]
        expected = starts + offsets[window_ids]
        in_range = corpus.next_position(term_ids, expected - slop) <= expected + slop
        window_ids = window_ids[in_range | (term_ids == _NO_TERM)]
        starts = starts[in_range | (term_ids == _NO_TERM)]
    shifted_starts = np.maximum(starts[:, None] - np.arange(slop + 1), 0)
    candidates = np.unique(window_ids[:, None] << 32 | shifted_starts)
    window_ids = candidates >> 32
    starts = candidates % 2**32
    first_term_matches = corpus.next_position(windows[window_ids, 0], starts) == starts
    return window_ids[first_term_matches], starts[first_term_matches]


def _match_in_order(
    corpus: _Postings, windows: np.ndarray, window_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match each window's words in order; return the earliest ends and skipped-word counts."""
    ends, n_skipped = starts, np.zeros_like(starts)
    for column in windows.T:
        term_ids = column[window_ids]
        positions = corpus.next_position(term_ids, ends)
        n_skipped += np.where(term_ids == _NO_TERM, 0, positions - ends)
        ends = np.where(term_ids == _NO_TERM, ends, positions + 1)
    return ends, n_skipped


def _merge_match_spans(
    match_keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    starts, ends = arrays.merge_intervals(
        match_keys << 32 | starts, match_keys << 32 | ends
    )
    return np.column_stack([starts >> 32, starts % 2**32, ends % 2**32])


def _decode_gaps(gap_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(gap_lists)
    return data.view("<i4"), offsets // 4


def _name_type(index: DataFrame) -> str:
    return index.schema["names"].dataType.elementType.simpleString()
