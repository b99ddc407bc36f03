"""Exact set similarity joins, for sets represented as distinct ``(item, value)`` rows.

A self-join on every value would be quadratic in the value's frequency. Instead, values are sorted
by ascending frequency, and two sets with enough overlap must share a value in their prefixes
(prefix filtering: Chaudhuri et al., 2006; Xiao et al., 2008). Frequent values still count towards
the overlap, but are only looked up when verifying candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.ordered import running_aggregate
from vigilake.storage.scratch import materialize

# Items that share a value are joined in tiles of roughly this many rows per side.
TILE_SIZE = 1000
# Sets with more values than this are ranked across multiple tasks.
LARGE_SET_THRESHOLD = 100_000


def overlapping_pairs(members: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return pairs ``item_a < item_b`` sharing at least two values, counted in ``shared_values``."""
    shared = materialize(_shared_values(members))
    most_frequent = shared.groupBy("item").agg(
        F.expr("max(struct(holders, value)) AS commonest")
    )
    prefixes = skew_safe_join(shared, most_frequent, ["item"]).where(
        "value != commonest.value"
    )
    # Of the two values excluded from the prefixes, only the less frequent can be in both sets.
    candidates = (
        _tiled_join_on_value(prefixes, prefixes, tile_size)
        .where("a.item < b.item")
        .groupBy(
            *exprs(
                "a.item AS item_a",
                "b.item AS item_b",
                "if(a.commonest < b.commonest, b.item, a.item) AS item",
                "least(a.commonest, b.commonest).value AS value",
            )
        )
        .agg(F.expr("count(*) AS met"))
    )
    return (
        skew_safe_join(candidates, shared, ["item", "value"], "left")
        .selectExpr(
            "item_a", "item_b", "met + int(holders IS NOT NULL) AS shared_values"
        )
        .where("shared_values >= 2")
    )


def similar_pairs(
    members: DataFrame,
    threshold: float,
    tile_size: int = TILE_SIZE,
    large_set: int = LARGE_SET_THRESHOLD,
) -> DataFrame:
    """Return all pairs ``item_a < item_b`` whose Jaccard ``similarity`` is at least ``threshold``.

    Identical sets are deduplicated for comparison, and matches are then expanded to all duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    sets = materialize(_group_identical_sets(members))
    unique_sets = sets.where("item = first").drop("first")
    sized = skew_safe_join(members, unique_sets, ["item"])
    similar = _similar_sets(sized, threshold, tile_size, large_set)
    identical = unique_sets.where("copies > 1").selectExpr(
        "item", "item AS other", "copies", "size", "1D"
    )
    pairs = materialize(similar.union(identical)).selectExpr(
        "*", "struct(item, other) AS value"
    )

    def expand_duplicates(side: str) -> DataFrame:
        keyed_pairs = pairs.withColumn("first", F.col(side)).drop("item", "other")
        return skew_safe_join(sets.select("item", "first"), keyed_pairs, ["first"])

    return (
        _tiled_join_on_value(
            expand_duplicates("item"), expand_duplicates("other"), tile_size
        )
        .where("a.first != b.first OR a.item < b.item")
        .selectExpr(
            "least(a.item, b.item) AS item_a",
            "greatest(a.item, b.item) AS item_b",
            "a.shared_values",
            "a.similarity",
        )
    )


def _group_identical_sets(members: DataFrame) -> DataFrame:
    """Return each item's set ``size``, representative item (``first``) and group count (``copies``).

    Sets are treated as identical if their sizes and two sums of 64-bit value hashes match.
    """
    checksums = ", ".join(
        f"sum(CAST(xxhash64({seed}, value) AS decimal(20)))" for seed in (1, 2)
    )
    sets = members.groupBy("item").agg(
        *exprs("count(*) AS size", f"array({checksums}) AS digest")
    )
    groups = sets.groupBy("size", "digest").agg(
        *exprs("min(item) AS first", "count(*) AS copies")
    )
    return skew_safe_join(sets, groups, ["size", "digest"]).drop("digest")


def _similar_sets(
    sized: DataFrame, threshold: float, tile_size: int, large_set: int
) -> DataFrame:
    """Return similar ``(item, other)`` pairs, with the larger ``copies`` count as ``holders``."""
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )

    def meets_threshold(overlap: str, size_a: str, size_b: str) -> str:
        return f"{overlap} * {numerator + denominator} >= {numerator} * ({size_a} + {size_b})"

    shared = materialize(_shared_values(sized))
    # "rest" is an upper bound on the overlap, assuming this value is the pair's first match.
    ranked = running_aggregate(
        shared.selectExpr("*", "xxhash64(value) AS digest", "1L AS rest"),
        keys=["item"],
        order_by=["holders", "digest", "value"],
        bucket=f"if(size > {large_set}, struct(holders, shiftright(digest, 54)), NULL)",
        measures={"rest": "sum"},
        descending=True,
    )
    smaller_set_prefixes = ranked.where(meets_threshold("rest", "size", "size"))
    larger_set_prefixes = ranked.where(f"rest * {denominator} >= {numerator} * size")
    candidates = (
        _tiled_join_on_value(smaller_set_prefixes, larger_set_prefixes, tile_size)
        .where("(a.size, a.item) < (b.size, b.item)")
        .where(meets_threshold("least(a.rest, b.rest)", "a.size", "b.size"))
        .selectExpr(
            "a.item",
            "b.item AS other",
            "b.size AS other_size",
            "b.copies AS other_copies",
        )
        .distinct()
    )
    other_values = shared.selectExpr("item AS other", "value")
    candidate_values = skew_safe_join(candidates, shared, ["item"])
    return (
        skew_safe_join(candidate_values, other_values, ["other", "value"], "left_semi")
        .groupBy("item", "other", "size", "other_size")
        .agg(
            *exprs(
                "count(*) AS shared_values",
                "max(greatest(copies, other_copies)) AS holders",
            )
        )
        .where(meets_threshold("shared_values", "size", "other_size"))
        .selectExpr(
            "item",
            "other",
            "holders",
            "shared_values",
            "shared_values / (size + other_size - shared_values) AS similarity",
        )
    )


def _shared_values(members: DataFrame) -> DataFrame:
    """Add each value's frequency as ``holders``, dropping singletons since they cannot overlap."""
    counts = (
        members.groupBy("value").agg(F.expr("count(*) AS holders")).where("holders > 1")
    )
    return skew_safe_join(members, counts, ["value"])


def _tiled_join_on_value(
    left: DataFrame, right: DataFrame, tile_size: int
) -> DataFrame:
    """Join on ``value`` into structs ``a`` and ``b``, salting hot keys to spread them over tasks."""
    num_salts = f"ceil(holders / {tile_size})"
    salt = f"pmod(xxhash64(item), {num_salts})"
    all_salts = f"explode(sequence(0, {num_salts} - 1))"
    salted_left = left.selectExpr(
        "value", "struct(*) AS a", f"{salt} AS across", f"{all_salts} AS down"
    )
    salted_right = right.selectExpr(
        "value", "struct(*) AS b", f"{all_salts} AS across", f"{salt} AS down"
    )
    # An explicit partition count prevents AQE coalescing: tiles have small input but large output.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["value", "across", "down"]
    return (
        salted_left.repartition(num_partitions, *join_keys)
        .join(salted_right, join_keys)
        .select("a", "b")
    )
