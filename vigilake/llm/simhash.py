"""SimHash near-duplicate detection using a meet-in-the-middle search over Hamming balls.

Two fingerprints are close if they share a bit-flipped variant halfway between them. Each distinct
fingerprint emits its variants, and a join on the variant pairs up the close ones. Fingerprints are
deduplicated first, and only a fixed number of them can produce any given variant, so the shuffle
has no hot keys.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.llm.frames import (
    pack_rows,
    row_key,
    materialize_to_scratch,
    text_or_empty,
)
from vigilake.operators.graph import connected_components
from vigilake.operators.joins import skew_safe_join

_BITS = 64
_HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 16
# Target number of variants in each task's hash table.
_VARIANTS_PER_TASK = 400_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and lowercased (ASCII only). Text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        contents = (value.as_py() or b"" for value in texts.cast(pa.large_binary()))
        return pa.array(
            [_simhash(content, shingle_words) for content in contents], pa.int64()
        )

    return simhash(text)


def near_duplicate_edges(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return edges ``(a, b)`` connecting distinct ``fingerprint`` values within ``max_distance``.

    Each fingerprint emits every variant within half the Hamming distance. An odd distance needs one
    extra bit flip. One of the two fingerprints has a majority of the differing bits set, so at that
    outer radius it is enough to emit the variants that only clear bits: a quarter of them.

    All fingerprints that share a variant get an edge to the smallest one within half the distance
    of that variant. This gives the same connected components as all colliding pairs would. Variants
    of even and odd bit parity never collide, so they are shuffled in separate passes to halve peak
    disk usage.
    """
    radius = max_distance // 2
    inner_masks = _bit_flip_masks(range(radius + 1))
    outer_masks = _bit_flip_masks([radius + 1]) if max_distance % 2 else []
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, fingerprints.count() * len(inner_masks) // _VARIANTS_PER_TASK
    )

    def generate_variants(flip_masks: list[int], parity: int) -> DataFrame:
        masks = F.from_json(F.lit(str(flip_masks)), "array<long>")
        exploded_df = fingerprints.select("fingerprint", F.explode(masks).alias("flip"))
        pruned_df = exploded_df.where(
            f"bit_count(flip) <= {radius} OR (fingerprint & flip) = flip"
        )
        variants = pruned_df.selectExpr(
            "fingerprint ^ flip AS variant", "fingerprint AS a"
        )
        return variants.where(f"bit_count(variant) % 2 = {parity}").repartition(
            n_partitions, "variant"
        )

    def build_edges(parity: int) -> DataFrame:
        min_by_variant = (
            generate_variants(inner_masks, parity)
            .groupBy("variant")
            .agg(F.min("a").alias("b"))
        )
        collisions = generate_variants(inner_masks + outer_masks, parity).join(
            min_by_variant.hint("shuffle_hash"), "variant"
        )
        pairs = collisions.select("a", "b").distinct()
        return materialize_to_scratch(
            pairs.where(f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}")
        )

    return build_edges(0).union(build_edges(1)).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the connected component's min id).

    Returns one row per input row, including duplicates, so empty input gives empty output. Other
    columns are ignored, and text is not truncated. Null text and text with no words have
    fingerprint 0 and are grouped as usual. Rows with a null id are grouped too, and
    ``component_id`` is null only if every id in the group is null.
    """
    members, representatives = _cluster_fingerprints(docs, shingle_words, max_distance)
    return skew_safe_join(members, representatives, ["fingerprint"]).selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    then of the whole row. Exact duplicate rows are reduced to one.
    """
    _, representatives = _cluster_fingerprints(docs, shingle_words, max_distance)
    dedup_window = Window.partitionBy("key").orderBy("tie")
    packed_df = pack_rows(docs, row_key()).withColumn(
        "tie", F.xxhash64(F.col("row").cast("string"))
    )
    deduped_df = packed_df.withColumn("copy", F.row_number().over(dedup_window)).where(
        "copy = 1"
    )
    return deduped_df.join(
        representatives.selectExpr("leader AS key"), "key", "left_semi"
    ).select("row.*")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's ``leader`` row key."""
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    members = materialize_to_scratch(
        docs.select(row_key().alias("key"), fingerprint_col)
    )
    min_key = F.expr("min(struct(key.doc_id IS NULL AS nameless, key)) AS first")
    nodes = materialize_to_scratch(members.groupBy("fingerprint").agg(min_key))
    # Size partitions by row count, not file size: each row explodes into hundreds of variants.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, nodes.count() * _BITS // _VARIANTS_PER_TASK)
    edges = near_duplicate_edges(
        nodes.select("fingerprint").repartition(n_partitions), max_distance
    )

    components = connected_components(edges).toDF("fingerprint", "component")
    labelled_nodes = nodes.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    representatives = labelled_nodes.groupBy("component").agg(
        F.min("first").key.alias("leader")
    )
    return members, skew_safe_join(
        labelled_nodes, representatives, ["component"]
    ).select("fingerprint", "leader")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    offsets = range(min(shingle_words, len(words)))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, offset, None) for offset in offsets))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _bit_flip_masks(bit_counts: range | list[int]) -> list[int]:
    """Return every signed 64-bit mask whose number of set bits is in ``bit_counts``."""
    bits = [1 << position for position in range(_BITS - 1)] + [-(1 << _BITS - 1)]
    return [
        sum(subset)
        for n_bits in bit_counts
        for subset in itertools.combinations(bits, n_bits)
    ]
