"""Detect benchmark contamination in training documents using a positional index of the corpus.

The index is independent of the benchmark, so it can be persisted and reused across benchmarks. A
benchmark is a DataFrame with an ``item_id`` column of any type and a ``text`` column.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.llm import arrays, postings
from vigilake.llm.frames import pack_rows, row_key, materialize_to_scratch
from vigilake.operators.joins import skew_safe_join

# Keep benchmark segments small, because every benchmark word starts a search window.
_BENCHMARK_SEGMENT_BYTES = 2 << 20


def index_corpus(
    docs: DataFrame, path: str | None = None, segment_bytes: int = arrays.BLOCK_BYTES
) -> DataFrame:
    """Build a positional index of all documents, stored at a new ``path`` or in scratch space."""
    return postings.build_index(docs, row_key(), path, segment_bytes)


def find_benchmark_matches(
    index: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 2
) -> DataFrame:
    """Find exact and near matches of benchmark n-grams; see :func:`postings.find_phrases`."""
    item_id = F.col("item_id").cast("string")
    item_index = postings.build_index(
        benchmark, item_id, segment_bytes=_BENCHMARK_SEGMENT_BYTES
    )
    return postings.find_phrases(index, item_index, window, slop)


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 2,
    max_words_per_hit: int = 20,
) -> DataFrame:
    """Measure the overlap between each indexed row and the benchmark.

    Returns ``doc_id``, the text's ``digest``, ``n_words``, ``n_hit`` (words in exact matches),
    ``n_near`` (words in exact or near matches), the sorted distinct ``items`` that match exactly,
    and a ``contaminated`` flag, set when ``n_hit > 0`` and ``n_words / n_hit`` is at most
    ``max_words_per_hit``.

    Every row is reported, including those with null or duplicate ids. Null and empty texts have no
    words, long texts are not truncated, and other columns are ignored. An item with a null id
    counts toward hits but is omitted from ``items``. An empty benchmark produces no hits, and an
    empty corpus produces no rows.
    """

    @F.arrow_udf("long")
    def count_covered_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for span_lists in batches:
            packed, offsets = arrays.flatten_lists(span_lists)
            shift = arrays.offsets_to_parent_indices(offsets) << 32
            starts, ends = arrays.merge_intervals(
                (packed >> 32) + shift, packed % 2**32 + shift
            )
            row_offsets = np.searchsorted(starts >> 32, np.arange(len(offsets)))
            yield pa.array(arrays.run_sums(ends - starts, row_offsets))

    packed_span = F.shiftleft("start", 32) + F.col("end")
    hits = (
        find_benchmark_matches(index, benchmark, window, slop)
        .groupBy("segment", "ordinal")
        .agg(
            count_covered_words(
                F.collect_set(F.when(F.col("exact"), packed_span))
            ).alias("n_hit"),
            count_covered_words(F.collect_set(packed_span)).alias("n_near"),
            F.expr("sort_array(collect_set(item) FILTER (WHERE exact)) AS items"),
        )
    )
    report = postings.indexed_documents(index).join(
        hits, ["segment", "ordinal"], "left"
    )
    return report.fillna(0, ["n_hit", "n_near"]).selectExpr(
        "name.*",
        "n_words",
        "n_hit",
        "n_near",
        "coalesce(items, array()) AS items",
        f"n_hit > 0 AND {max_words_per_hit:d} * n_hit >= n_words AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_words_per_hit: int = 20
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`, preserving all columns."""
    report = measure_contamination(
        index_corpus(docs), benchmark, window, 0, max_words_per_hit
    )
    keys = report.where("contaminated").selectExpr("struct(doc_id, digest) AS key")
    contaminated_keys = materialize_to_scratch(keys.distinct())
    return skew_safe_join(
        pack_rows(docs, row_key()), contaminated_keys, ["key"], "left_anti"
    ).select("row.*")
