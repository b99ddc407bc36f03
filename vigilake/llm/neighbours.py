"""Approximate nearest neighbour search by cosine similarity, with adaptive dimension sampling.

Unit vectors are randomly rotated, assigned to the inverted list of their nearest centroid and
stored in column blocks. After rotation, the leading dimensions give an unbiased sample of the
distance. Within each probed list, a hypothesis test on the partial distance prunes candidates that
are unlikely to enter the query's current top k (Gao and Long, 2023). The remaining candidates are
scored on the original vectors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.llm import arrays
from vigilake.llm.frames import materialize_to_scratch

_QUERIES_PER_BATCH = 256
_ELEMENTS_PER_BATCH = 1 << 20
_KMEANS_ITERATIONS = 10
_CALIBRATION_QUERIES = 500
# Upper bound on the float32 rounding error in a squared distance between unit vectors.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index of stored blocks, a rotation and centroids.

    The size of the fitted parameters is bounded by the training sample.

    Attributes:
        vectors: The ``vec_id`` and ``vector`` of every indexed row.
        blocks: One row per ``block`` of a list, with ``vec_ids``, ``columns`` and ``originals``.
        first_blocks: The id of each list's first block, followed by the total block count.
        probes: The number of lists a query must probe to reach the target recall.
    """

    vectors: DataFrame
    blocks: DataFrame
    rotation: np.ndarray
    centroids: np.ndarray
    first_blocks: np.ndarray
    block_dims: int
    probes: int


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` for rows with an id and a finite, non-zero ``embedding``."""
    vector = F.col("embedding").cast("array<double>").alias("vector")
    return embeddings.select(F.col("vec_id").cast("long"), vector).where(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(x) < double('inf'))"
    )


def build_vector_index(
    embeddings: DataFrame,
    target_recall: float = 0.97,
    sample_rows: int = 20_000,
    block_rows: int = 2048,
    block_dims: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid rows, fitting the centroids and probe count on up to ``sample_rows`` of them.

    Rows are dropped if the id is null or the vector is null, all zeros or contains a null or
    non-finite value. Only vectors of the most common length are kept, since cosine similarity
    requires equal lengths. Ids are deduplicated by keeping the first vector in array sort order.
    Other columns are ignored. Long lists are split into blocks of about ``block_rows`` rows to
    bound the group size.
    """
    valid_vectors = select_valid_vectors(embeddings)
    dim_counts = valid_vectors.groupBy(F.size("vector").alias("dims")).count()
    dims = (dim_counts.orderBy(F.desc("count"), "dims").first() or [1])[0]
    same_dim_vectors = valid_vectors.where(F.size("vector") == dims)
    row_num = F.row_number().over(Window.partitionBy("vec_id").orderBy("vector"))
    vectors = materialize_to_scratch(
        same_dim_vectors.withColumn("copy", row_num).where("copy = 1").drop("copy")
    )

    n_vectors = vectors.count()
    rng = np.random.default_rng(seed)
    sample_key = F.xxhash64("vec_id", F.lit(seed)) / 2.0**64 + 0.5
    sample_df = (
        vectors.where(sample_key * n_vectors <= 2 * sample_rows)
        .orderBy(sample_key, "vec_id")
        .limit(sample_rows)
    )
    rotation, r_factor = np.linalg.qr(rng.standard_normal((dims, dims)))
    rotation *= np.sign(np.diag(r_factor))
    sample = _normalize_and_rotate(
        _to_scaled_matrix(sample_df.toArrow()["vector"].combine_chunks(), dims),
        rotation,
    )
    centroids = _spherical_kmeans(sample, min(math.isqrt(n_vectors), len(sample) // 16))

    @F.arrow_udf("long")
    def assign_list(rows: pa.Array) -> pa.Array:
        return pa.array(
            (
                _normalize_and_rotate(_to_scaled_matrix(rows, dims), rotation)
                @ centroids.T
            ).argmax(axis=1)
        )

    def pack_block(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        originals = _to_scaled_matrix(group["vector"].combine_chunks(), dims)
        column_blocks = _split_column_blocks(
            _normalize_and_rotate(originals, rotation), block_dims
        )
        return pa.table(
            {
                "block": group["block"][:1],
                "vec_ids": [group["vec_id"].to_numpy()],
                "columns": [[block.tobytes() for block in column_blocks]],
                "originals": [originals.tobytes()],
            }
        )

    with_list_ids = vectors.withColumn("list", assign_list("vector"))
    list_sizes = dict(with_list_ids.groupBy("list").count().collect())
    block_counts = [
        math.ceil(list_sizes.get(list_id, 0) / block_rows)
        for list_id in range(len(centroids))
    ]
    first_blocks = arrays.lengths_to_offsets(np.array(block_counts))
    block_offsets = F.from_json(F.lit(str(first_blocks.tolist())), "array<long>")
    start = block_offsets[F.col("list")]
    end = block_offsets[F.col("list") + 1]
    with_block_ids = with_list_ids.withColumn(
        "block", start + F.pmod(F.xxhash64("vec_id"), end - start)
    )
    schema = "block long, vec_ids array<long>, columns array<binary>, originals binary"
    blocks = materialize_to_scratch(
        with_block_ids.groupBy("block").applyInArrow(pack_block, schema)
    )
    probes = _calibrate_probe_count(sample, centroids, target_recall)
    return VectorIndex(
        vectors, blocks, rotation, centroids, first_blocks, block_dims, probes
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 5, significance: float = 0.001
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    ``queries`` has ``vec_id`` and ``vector`` columns, as returned by :func:`select_valid_vectors`.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
    similarity of the original vectors. Ties go to the smaller id, and self-matches are excluded. A
    query gets fewer than ``k`` results only if the index has too few vectors, and none if its
    dimension differs from the index's.

    The nearest lists are scanned first, giving each query a search radius for the remaining lists.
    Each test wrongly prunes a candidate with probability at most ``significance``; 0 disables the
    tests.
    """
    valid_queries = queries.where(F.size("vector") == len(index.rotation))
    valid_queries = valid_queries.selectExpr("vec_id AS query_id", "vector")
    initial_probes = math.ceil(index.probes / 8)
    unbounded_queries = valid_queries.withColumn("floor", F.lit(None).cast("double"))
    first_pass = materialize_to_scratch(
        _select_top_k(
            _probe(
                index,
                unbounded_queries,
                0,
                initial_probes,
                initial_probes,
                k,
                significance,
            ),
            k,
        )
    )

    min_scores = first_pass.where(F.col("rank") == k).selectExpr(
        "query_id", "score AS floor"
    )
    bounded_queries = valid_queries.join(min_scores, "query_id", "left")
    second_pass = _probe(
        index,
        bounded_queries,
        initial_probes,
        index.probes,
        len(index.centroids),
        k,
        significance,
    )
    return _select_top_k(first_pass.drop("rank").unionByName(second_pass), k)


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 5) -> float:
    """Measure recall@k of the approximate search against an exhaustive scan."""
    exhaustive_index = replace(
        index, probes=len(index.centroids), block_dims=len(index.rotation)
    )
    ground_truth = nearest_neighbours(exhaustive_index, queries, k, significance=0)
    retrieved = nearest_neighbours(index, queries, k).selectExpr(
        "query_id", "vec_id", "1 AS hit"
    )
    joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def compute_pruning_thresholds(
    dims: int, block_dims: int, significance: float
) -> np.ndarray:
    """Compute each column block's pruning threshold as a fraction of the full squared distance.

    After a random rotation, the fraction accumulated by the end of a block follows a beta
    distribution. The threshold is the value it exceeds with probability ``significance``.
    """
    grid = (np.arange(4096) + 0.5) / 4096
    thresholds = []
    for prefix_dims in range(block_dims, dims, block_dims):
        log_density = (prefix_dims / 2 - 1) * np.log(grid) + (
            (dims - prefix_dims) / 2 - 1
        ) * np.log1p(-grid)
        mass = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds.append(
            (np.searchsorted(mass, (1 - significance) * mass[-1]) + 1) / len(grid)
        )
    return (
        np.array([*thresholds, 1.0]) if significance else np.ones(len(thresholds) + 1)
    )


def scan_block(
    query_blocks: list[np.ndarray],
    column_blocks: list[np.ndarray],
    radii: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass every pruning test.

    ``radii`` holds each query's squared search radius. To tighten it, full distances are first
    computed for the candidates closest on the first column block. Each later column block is read
    only for pairs that have not been pruned.
    """
    sq_norms = (query_blocks[0] ** 2).sum(axis=1)[:, None] + (
        column_blocks[0] ** 2
    ).sum(axis=1)
    partial_dists = sq_norms - 2 * query_blocks[0] @ column_blocks[0].T
    # Take k + 1 candidates, because one of them may be the query itself.
    if partial_dists.shape[1] > k:
        closest_idx = np.argpartition(partial_dists, k, axis=1)[:, : k + 1]
        block_dists = (
            ((c[closest_idx] - q[:, None]) ** 2).sum(axis=2)
            for q, c in zip(query_blocks, column_blocks)
        )
        radii = np.minimum(radii, sum(block_dists).max(axis=1))

    limits = radii[:, None] * thresholds + _TOLERANCE
    query_idx, candidate_idx = np.nonzero(partial_dists <= limits[:, :1])
    partial_dists = partial_dists[query_idx, candidate_idx]
    for i in range(1, len(column_blocks)):
        differences = column_blocks[i].take(candidate_idx, axis=0) - query_blocks[
            i
        ].take(query_idx, axis=0)
        partial_dists += np.einsum("ij,ij->i", differences, differences)
        active = partial_dists <= limits[query_idx, i]
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        partial_dists = partial_dists[active]
    return query_idx, candidate_idx


def _probe(
    index: VectorIndex,
    queries: DataFrame,
    start: int,
    stop: int,
    fallback_stop: int,
    k: int,
    significance: float,
) -> DataFrame:
    """Probe each query's lists ranked ``[start, stop)`` by distance and return the top k per block.

    Queries without a minimum score (``floor``) yet use ``fallback_stop`` instead of ``stop``.
    """
    rotation = index.rotation
    centroids = index.centroids
    first_blocks = index.first_blocks
    dims, block_dims = len(rotation), index.block_dims
    thresholds = compute_pruning_thresholds(dims, block_dims, significance)

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_vectors = _to_scaled_matrix(batch["vector"], dims)
            min_scores = batch["floor"].fill_null(-np.inf).to_numpy()
            similarities = _normalize_and_rotate(query_vectors, rotation) @ centroids.T
            list_ranks = np.argsort(-similarities, axis=1, kind="stable").argsort(
                axis=1
            )
            stops = np.where(np.isinf(min_scores), fallback_stop, stop)[:, None]
            for list_id, probe_mask in enumerate(
                ((list_ranks >= start) & (list_ranks < stops)).T
            ):
                query_idx = np.flatnonzero(probe_mask)
                for chunk in arrays.slice_by_weight(
                    np.ones_like(query_idx), _QUERIES_PER_BATCH
                ):
                    rows = query_idx[chunk]
                    yield pa.record_batch(
                        {
                            "blocks": [np.arange(*first_blocks[list_id : list_id + 2])],
                            "query_ids": [batch["query_id"].to_numpy()[rows]],
                            "floors": [min_scores[rows]],
                            "asked": [query_vectors[rows].tobytes()],
                        }
                    )

    def score_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            query_ids, vec_ids, min_scores = (
                row[name].values.to_numpy()
                for name in ("query_ids", "vec_ids", "floors")
            )
            query_vectors = np.frombuffer(row["asked"].as_py()).reshape(-1, dims)
            originals = np.frombuffer(row["originals"].as_py()).reshape(-1, dims)
            column_blocks = [
                np.frombuffer(block.as_py(), np.float32).reshape(len(vec_ids), -1)
                for block in row["columns"]
            ]
            if len(column_blocks) != len(thresholds):
                column_blocks = _split_column_blocks(
                    np.hstack(column_blocks), block_dims
                )
            query_blocks = _split_column_blocks(
                _normalize_and_rotate(query_vectors, rotation), block_dims
            )
            query_idx, candidate_idx = scan_block(
                query_blocks, column_blocks, 2 - 2 * min_scores, thresholds, k
            )
            not_self = query_ids[query_idx] != vec_ids[candidate_idx]
            query_idx = query_idx[not_self]
            candidate_idx = candidate_idx[not_self]
            scores = _cosine_similarities(
                query_vectors, query_idx, originals, candidate_idx
            )
            order = np.lexsort((candidate_idx, -scores, query_idx))
            top_k = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            results = [
                query_ids[query_idx[top_k]],
                vec_ids[candidate_idx[top_k]],
                scores[top_k],
            ]
            yield pa.record_batch(results, ["query_id", "vec_id", "score"])

    query_batches = queries.mapInArrow(
        route_queries,
        "blocks array<long>, query_ids array<long>, floors array<double>, asked binary",
    )
    queries_by_block = query_batches.withColumn("block", F.explode("blocks")).drop(
        "blocks"
    )
    joined = queries_by_block.join(index.blocks, "block")
    return joined.mapInArrow(
        score_candidates, "query_id long, vec_id long, score double"
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_scaled_matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Stack vectors as rows, each scaled by a power of two to avoid overflow and keep cosines."""
    rows = vectors.flatten().to_numpy().reshape(-1, dims)
    return np.ldexp(rows, -np.frexp(abs(rows).max(axis=1, keepdims=True))[1])


def _normalize_and_rotate(rows: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True) @ rotation).astype(
        np.float32
    )


def _split_column_blocks(rows: np.ndarray, block_dims: int) -> list[np.ndarray]:
    starts = range(0, rows.shape[1], block_dims)
    return [
        np.ascontiguousarray(rows[:, start : start + block_dims]) for start in starts
    ]


def _cosine_similarities(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair of rows selected by the index arrays.

    Each pair is summed separately, so equal vectors get equal scores wherever they are stored.
    """
    scores = np.empty(len(left_idx))
    for chunk in arrays.slice_by_weight(
        np.full(len(left_idx), left.shape[1]), _ELEMENTS_PER_BATCH
    ):
        a = left[left_idx[chunk]]
        b = right[right_idx[chunk]]
        norm_products = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        scores[chunk] = (a * b).sum(axis=1) / norm_products
    return scores


def _spherical_kmeans(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit centroids on the sample, holding out the rows used as calibration queries.

    Returns a single placeholder centroid if ``n_lists`` is less than 2.
    """
    if n_lists < 2:
        return np.ones((1, sample.shape[1]), np.float32)
    train_rows = sample[min(_CALIBRATION_QUERIES, len(sample) // 4) :]
    centroids = np.unique(train_rows[:n_lists], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        sums = 1e-3 * centroids
        np.add.at(sums, (train_rows @ centroids.T).argmax(axis=1), train_rows)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _calibrate_probe_count(
    sample: np.ndarray, centroids: np.ndarray, target_recall: float, k: int = 10
) -> int:
    """Return the number of lists to probe to reach ``target_recall`` within the sample."""
    if len(centroids) == 1:
        return 1
    queries = sample[: min(_CALIBRATION_QUERIES, len(sample) // 4)]
    similarities = queries @ sample.T
    np.fill_diagonal(similarities, -np.inf)
    neighbour_list_ids = (sample @ centroids.T).argmax(axis=1)[
        np.argpartition(-similarities, k, axis=1)[:, :k]
    ]
    list_ranks = np.argsort(-queries @ centroids.T, axis=1).argsort(axis=1)
    return (
        int(
            np.quantile(
                np.take_along_axis(list_ranks, neighbour_list_ids, axis=1),
                target_recall,
                method="higher",
            )
        )
        + 1
    )
