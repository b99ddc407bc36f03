"""Exact substring deduplication across documents, using a log-structured index of suffix arrays.

Documents are processed in batches in ascending id order. Each batch's suffix array is merge-scanned
against the existing levels for long matches and then added as a new level. Two levels with the same
number of batches are merged, so ``n`` batches produce at most ``log2(n) + 1`` levels.

Spark shuffles suffixes to shards by prefix, and each shard maintains its own levels. Shard size is
independent of corpus size: a larger corpus gets more shards. Entries are deduplicated before the
shuffle, and hot prefixes are partitioned by full window instead to avoid skew.

Each task has a bounded fan-out. If there are more shards than that, the shuffle runs in several
stages that route suffixes to progressively smaller shard ranges, deduplicating at each stage. This
keeps blocks large enough to compress, and stops a passage that occurs in every task from
overloading its shard.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm import arrays, suffix_arrays
from vigilake.llm.frames import (
    pack_rows,
    document_id,
    materialize_to_scratch,
    unpack_rows,
    text_or_empty,
)
from vigilake.llm.suffix_arrays import ANCHOR_BYTES, DOC, Entries
from vigilake.operators.joins import skew_safe_join

# A block holds compressed entries for one shard: part of a batch, or a level of ``batches``
# batches. Before the final shuffle stage it targets a shard range, identified by its first shard.
# Duplicate spans that have already been found are stored as blocks with null keys.
_BLOCK_SCHEMA = "shard int, turn int, batches int, size int, keys binary, places binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    [(name, pa.int32()) for name in ("shard", "turn", "batches", "size")]
    + [("keys", pa.binary()), ("places", pa.binary())]
)
_ENTRIES_PER_FLUSH = 1 << 18
SHARD_BYTES = 6 << 20
_SHARDS_PER_TASK = 32
# Minimum sample count for a prefix to be a hot key, and the maximum number of hot keys tracked.
_HOT_KEY_SAMPLE_HITS = 256
_MAX_HOT_KEYS = 1 << 20


@dataclass(frozen=True)
class Sharding:
    """Settings for partitioning suffixes into shards. They affect load balance, never the result.

    With the default ``fan_out`` and shard size, one shuffle stage handles 50 GB of text and two
    handle 400 TB.
    """

    length: int
    shards: int
    hot_anchors: np.ndarray
    fan_out: int = 8192

    def reaches(self) -> list[int]:
        """Return the number of consecutive shards per destination at each shuffle stage."""
        n_stages = max(1, math.ceil(math.log(self.shards, self.fan_out)))
        stage_fan_out = math.ceil(self.shards ** (1 / n_stages))
        return [stage_fan_out**remaining for remaining in reversed(range(n_stages))]


@dataclass(frozen=True)
class SuffixIndex:
    """The index levels of all shards. ``levels`` is a plain table that can be saved and reloaded."""

    sharding: Sharding
    levels: DataFrame | None = None


def plan_sharding(
    docs: DataFrame, length: int = 50, shard_bytes: int = SHARD_BYTES
) -> Sharding:
    """Plan shards that each hold about ``shard_bytes`` of the input text.

    Samples the input to find hot keys: suffix prefixes that alone would fill a quarter of a shard.
    """
    if not ANCHOR_BYTES <= length <= suffix_arrays.MAX_LENGTH:
        raise ValueError(
            f"length must be from {ANCHOR_BYTES} to {suffix_arrays.MAX_LENGTH}"
        )

    def count_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _buffer_entries(_iter_entries(batches, length)):
            is_original = ~suffix_arrays.occurs_in_earlier_doc(
                entries.keys, entries.places[:, DOC]
            )
            anchor_hashes = suffix_arrays.hash_rows(
                entries.keys[is_original, :ANCHOR_BYTES]
            )
            yield pa.record_batch(
                list(np.unique(anchor_hashes, return_counts=True)), ["anchor", "n"]
            )

    total_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    fraction = min(
        1.0, _HOT_KEY_SAMPLE_HITS * 2 * (length - ANCHOR_BYTES + 2) / shard_bytes
    )
    sample = _select_keyed_texts(docs, F.lit(0)).sample(fraction, seed=0)
    counts = sample.mapInArrow(count_anchors, "anchor long, n long").groupBy("anchor")
    frequent = counts.agg(F.sum("n").alias("n")).where(f"n >= {_HOT_KEY_SAMPLE_HITS}")
    hot_anchors = (
        frequent.orderBy(F.desc("n"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()["anchor"]
        .to_numpy()
    )
    return Sharding(
        length, max(parallelism, total_bytes // shard_bytes + 1), hot_anchors
    )


def remove_repeats(
    docs: DataFrame, length: int = 50, batches: int = 8, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Adds two columns, replacing any with the same names: ``removed``, the maximal duplicate UTF-8
    byte ranges as ``start`` and ``end``, and ``kept``, the remaining bytes. ``kept`` is binary
    because a range may end mid-character. Matching uses the full original texts, and matches never
    cross document boundaries.

    Nothing is removed from null, empty or short texts, and repetition within a single document is
    ignored. Rows with the same id are not matched against each other, and duplicate rows all get
    the same result. Rows with a null id are excluded from matching and keep their full text. Empty
    input produces empty output.
    """
    index = SuffixIndex(plan_sharding(docs, length, shard_bytes))
    return _dedupe_against_index(docs, index, batches, keep_levels=False)[0]


def extend_index(
    index: SuffixIndex, docs: DataFrame, batches: int = 1
) -> tuple[DataFrame, SuffixIndex]:
    """Deduplicate new documents against each other and ``index``, as in :func:`remove_repeats`.

    Also returns the updated index. Start from ``SuffixIndex(plan_sharding(...))``.
    """
    deduplicated, levels = _dedupe_against_index(docs, index, batches, keep_levels=True)
    return deduplicated, SuffixIndex(index.sharding, levels)


def build_suffix_blocks(
    texts: DataFrame, sharding: Sharding, last_ids: list[int]
) -> DataFrame:
    """Build per-shard suffix blocks from rows of ``doc_id``, ``digest`` and ``text``.

    ``last_ids`` holds the last document id of each batch. Row order determines which duplicates a
    task removes, and therefore what it sends to each shard. Rows are sorted to make this
    deterministic: a task retried after executor loss must reproduce exactly the output that
    completed shards have already consumed.
    """
    bounds = np.array(last_ids, np.int64)
    range_sizes = sharding.reaches()
    blocks = texts.sortWithinPartitions("doc_id", "digest").mapInArrow(
        lambda batches: _partition_suffixes(
            _iter_entries(batches, sharding.length), sharding, bounds, range_sizes[0]
        ),
        _BLOCK_SCHEMA,
    )
    for range_size, next_range_size in itertools.pairwise(range_sizes):
        repartition = partial(
            _repartition_blocks,
            sharding=sharding,
            last_ids=bounds,
            reach=next_range_size,
        )
        blocks = _shuffle_blocks(blocks, sharding, range_size).mapInArrow(
            repartition, _BLOCK_SCHEMA
        )
    return blocks


def _dedupe_against_index(
    docs: DataFrame, index: SuffixIndex, batches: int, keep_levels: bool
) -> tuple[DataFrame, DataFrame]:
    sharding = index.sharding
    quantiles = [i / batches for i in range(1, batches + 1)]
    id_counts = docs.select(document_id()).dropna().groupBy("doc_id").count()
    last_ids, max_rows_per_id = id_counts.agg(
        F.percentile_approx("doc_id", quantiles), F.max("count")
    ).first()
    # Digests make up a fifth of the shuffle data and are only needed when ids are not unique.
    digest = F.lit(0) if max_rows_per_id == 1 else F.xxhash64(text_or_empty())

    blocks = build_suffix_blocks(
        _select_keyed_texts(docs, digest), sharding, last_ids or []
    )
    if index.levels is not None:
        blocks = blocks.unionByName(index.levels)
    scan = partial(_scan_shards, length=sharding.length, keep_levels=keep_levels)
    scanned = materialize_to_scratch(
        _shuffle_blocks(blocks, sharding, reach=1).mapInArrow(scan, _BLOCK_SCHEMA)
    )
    spans = scanned.where("keys IS NULL").mapInArrow(
        _decode_spans, "doc_id long, digest long, span long"
    )
    return _remove_spans(docs, digest, spans), scanned.where("keys IS NOT NULL")


def _select_keyed_texts(docs: DataFrame, digest: Column) -> DataFrame:
    columns = (
        document_id(),
        digest.cast("long").alias("digest"),
        text_or_empty().alias("text"),
    )
    return docs.select(*columns).where("doc_id IS NOT NULL")


def _shuffle_blocks(blocks: DataFrame, sharding: Sharding, reach: int) -> DataFrame:
    """Shuffle each block to the partition of one of its ``reach`` shards, in deterministic order."""
    n_shards = sharding.shards
    hash_expr = "xxhash64(keys, places)"
    n_partitions = max(min(n_shards, sharding.fan_out), n_shards // _SHARDS_PER_TASK)
    shard_expr = f"shard + pmod({hash_expr}, least({reach}, {n_shards} - shard))"
    shuffled = blocks.repartitionById(
        n_partitions, F.expr(f"int(({shard_expr}) * {n_partitions} DIV {n_shards})")
    )
    return shuffled.sortWithinPartitions("shard", "turn", F.expr(hash_expr))


def _iter_entries(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[Entries]:
    """Yield the entries of a task's distinct documents in small chunks."""
    for block in arrays.iter_text_blocks(batches, arrays.BLOCK_BYTES):
        doc_keys = np.column_stack([block["doc_id"], block["digest"]])
        doc_keys, row_indices = np.unique(doc_keys, axis=0, return_index=True)
        data, offsets = arrays.flatten_bytes(block["text"].take(row_indices))
        yield from suffix_arrays.extract_entries(data, offsets, doc_keys, length)


def _buffer_entries(parts: Iterable[Entries]) -> Iterator[Entries]:
    """Buffer small chunks of entries, flushing at ``_ENTRIES_PER_FLUSH`` and at end of input."""
    pending, size = [], 0
    for entries in parts:
        pending.append(entries)
        size += entries.size
        if size >= _ENTRIES_PER_FLUSH:
            combined = suffix_arrays.concatenate(pending)
            pending = []
            size = 0
            yield combined
    if size:
        yield suffix_arrays.concatenate(pending)


def _partition_suffixes(
    parts: Iterable[Entries], sharding: Sharding, last_ids: np.ndarray, reach: int
) -> Iterator[pa.RecordBatch]:
    """Partition a task's suffixes into blocks by batch and by range of ``reach`` shards."""

    def build_blocks(entries: Entries, hashes: np.ndarray) -> Iterator[dict]:
        shards = hashes % sharding.shards // reach * reach
        batch_ids = np.searchsorted(last_ids, entries.places[:, DOC])
        order = np.lexsort((batch_ids, shards))
        for start, end in itertools.pairwise(
            arrays.run_offsets(shards[order], batch_ids[order])
        ):
            first = order[start]
            yield _encode_block(
                shards[first], batch_ids[first], 0, *entries.take(order[start:end])
            )

    length = sharding.length
    for entries in _buffer_entries(parts):
        is_duplicate = suffix_arrays.occurs_in_earlier_doc(
            entries.keys, entries.places[:, DOC]
        )
        spans = suffix_arrays.merge_spans(
            suffix_arrays.covered_spans(entries.where(is_duplicate), length)
        )
        anchor_hashes = suffix_arrays.hash_rows(entries.keys[:, :ANCHOR_BYTES])
        is_hot = np.isin(anchor_hashes, sharding.hot_anchors)
        is_regular = ~is_duplicate & ~is_hot
        blocks = [
            _encode_block(
                entries.places[:, DOC].sum() % sharding.shards, 0, 0, None, spans
            )
        ]
        blocks += build_blocks(entries.where(is_regular), anchor_hashes[is_regular])
        hot_indices = np.flatnonzero(~is_duplicate & is_hot)
        weights = suffix_arrays.window_counts(entries)[hot_indices]
        for part in arrays.slice_by_weight(weights, _ENTRIES_PER_FLUSH):
            windows = suffix_arrays.explode_windows(
                entries.take(hot_indices[part]), length
            )
            blocks += build_blocks(windows, suffix_arrays.hash_rows(windows.keys))
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)


def _repartition_blocks(
    batches: Iterable[pa.RecordBatch],
    sharding: Sharding,
    last_ids: np.ndarray,
    reach: int,
) -> Iterator[pa.RecordBatch]:
    """Repartition incoming suffixes into smaller shard ranges. Span blocks pass through as is."""
    span_blocks = []

    def iter_input_entries() -> Iterator[Entries]:
        for block in _iter_blocks(batches):
            if block["keys"] is None:
                span_blocks.append(block)
            else:
                yield _decode_entries(block, sharding.length)

    yield from _partition_suffixes(iter_input_entries(), sharding, last_ids, reach)
    yield pa.RecordBatch.from_pylist(span_blocks, _BLOCK_ARROW_SCHEMA)


def _scan_shards(
    batches: Iterable[pa.RecordBatch], length: int, keep_levels: bool
) -> Iterator[pa.RecordBatch]:
    for shard, blocks in itertools.groupby(
        _iter_blocks(batches), lambda block: block["shard"]
    ):
        yield from _scan_shard(shard, blocks, length, keep_levels)


def _scan_shard(
    shard: int, shard_blocks: Iterable[dict], length: int, keep_levels: bool
) -> Iterator[pa.RecordBatch]:
    """Match a shard's blocks against its levels in batch order, adding each batch as a level."""
    levels: list[tuple[int, Entries]] = []
    for batch_id, group in itertools.groupby(shard_blocks, lambda block: block["turn"]):
        blocks = list(group)
        output = [block for block in blocks if block["keys"] is None]
        parts = [
            _decode_entries(block, length)
            for block in blocks
            if block["keys"] is not None
        ]
        if batch_id < 0:
            levels.append((blocks[0]["batches"], parts[0]))
        elif parts:
            batch = suffix_arrays.suffix_array(*parts)
            _merge_equal_levels(levels)
            candidates = [suffix_arrays.merge_scan(level, batch) for _, level in levels]
            spans, new_entries = suffix_arrays.find_long_matches(
                batch, candidates, length
            )
            levels.append((1, new_entries))
            output.append(
                _encode_block(
                    shard, batch_id, 0, None, suffix_arrays.merge_spans(spans)
                )
            )
        yield pa.RecordBatch.from_pylist(output, _BLOCK_ARROW_SCHEMA)

    if keep_levels:
        _merge_equal_levels(levels)
        for batch_id, (n_batches, level) in enumerate(levels, start=-len(levels)):
            yield pa.RecordBatch.from_pylist(
                [_encode_block(shard, batch_id, n_batches, *level)], _BLOCK_ARROW_SCHEMA
            )


def _merge_equal_levels(levels: list[tuple[int, Entries]]) -> None:
    while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
        (n_batches, newer), (_, older) = levels.pop(), levels.pop()
        levels.append((2 * n_batches, suffix_arrays.suffix_array(older, newer)))


def _encode_block(
    shard, batch_id, batches: int, keys: np.ndarray | None, locations: np.ndarray
) -> dict:
    """Compress keys and locations into a block.

    Locations are stored as byte planes because most of their bytes are zero or similar.
    """
    codec = pa.Codec("zstd", compression_level=2)
    byte_planes = np.ascontiguousarray(np.ascontiguousarray(locations).view(np.uint8).T)
    return {
        "shard": int(shard),
        "turn": int(batch_id),
        "batches": batches,
        "size": len(locations),
        "keys": (
            None if keys is None else codec.compress(keys.reshape(-1), asbytes=True)
        ),
        "places": codec.compress(byte_planes.reshape(-1), asbytes=True),
    }


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (block for batch in batches for block in batch.to_pylist())


def _decompress(content: bytes, *shape: int) -> np.ndarray:
    decompressed = pa.Codec("zstd").decompress(content, shape[0] * shape[1])
    return np.frombuffer(decompressed, np.uint8).reshape(shape)


def _decode_locations(block: dict) -> np.ndarray:
    return np.ascontiguousarray(_decompress(block["places"], 32, block["size"]).T).view(
        np.int64
    )


def _decode_entries(block: dict, length: int) -> Entries:
    keys = _decompress(block["keys"], block["size"], suffix_arrays.key_width(length))
    return Entries(keys, _decode_locations(block))


def _decode_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        doc_id, digest, start, end = _decode_locations(block).T
        yield pa.record_batch(
            {"doc_id": doc_id, "digest": digest, "span": start << 32 | end}
        )


def _remove_spans(docs: DataFrame, digest: Column, spans: DataFrame) -> DataFrame:
    """Join spans to their documents and remove them from the text.

    A document's span count is bounded by its window count.
    """

    @F.arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(texts)
        packed, span_offsets = arrays.flatten_lists(span_lists)
        shift = arrays.offsets_to_parent_indices(span_offsets) << 32
        starts, ends = arrays.merge_intervals(
            (packed >> 32) + shift, packed % 2**32 + shift
        )
        rows = starts >> 32
        starts = starts % 2**32
        ends = ends % 2**32
        run_offsets = np.searchsorted(rows, np.arange(len(offsets)))

        boundaries = np.column_stack([starts, ends]) + offsets[rows, None]
        segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        output_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[run_offsets]
        return arrays.struct_array(
            removed=arrays.list_array(
                arrays.struct_array(start=starts, end=ends), run_offsets
            ),
            kept=arrays.binary_array(data[keep_mask], output_offsets),
        )

    grouped = spans.groupBy(F.struct("doc_id", "digest").alias("key"))
    spans_by_doc = grouped.agg(F.collect_set("span").alias("spans"))
    keyed_docs = pack_rows(
        docs, F.struct(document_id(), digest.cast("long").alias("digest"))
    )
    joined = skew_safe_join(keyed_docs, spans_by_doc, ["key"], "left")
    return unpack_rows(joined, strip_spans(F.col("row.text").cast("string"), "spans"))
