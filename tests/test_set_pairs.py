import random
from itertools import combinations

import pytest

from tests.support import assert_same_rows
from vigilake.operators import set_pairs
from vigilake.operators.set_pairs import overlapping_pairs, similar_pairs


@pytest.fixture(scope="module")
def sets():
    rng = random.Random(4)
    values = [*"aaaaaaaabbbbccdefghij", *(f"rare{n}" for n in range(10))]
    samples = {n: set(rng.choices(values, k=rng.randint(1, 9))) for n in range(80)}
    return {
        n: sample | {f"own{n}"} if n % 2 else sample for n, sample in samples.items()
    }


@pytest.fixture(scope="module")
def members(spark, sets):
    rows = [(item, value) for item, values in sets.items() for value in values]
    return spark.createDataFrame(rows, "item int, value string")


def compute_pairwise_overlaps(sets):
    for a, b in combinations(sets, 2):
        intersection_size = len(sets[a] & sets[b])
        yield a, b, intersection_size, intersection_size / len(sets[a] | sets[b])


@pytest.mark.parametrize("tile_size", [3, 1000])
def test_overlapping_pairs(members, sets, tile_size):
    expected = [pair[:3] for pair in compute_pairwise_overlaps(sets) if pair[2] >= 2]
    assert_same_rows(overlapping_pairs(members, tile_size), expected)


@pytest.mark.parametrize(
    ("threshold", "large_set"), [(0.3, 3), (0.6, 3), (0.6, 1000), (1, 1000)]
)
def test_similar_pairs(members, sets, threshold, large_set):
    expected = [
        pair for pair in compute_pairwise_overlaps(sets) if pair[3] >= threshold
    ]
    assert_same_rows(
        similar_pairs(members, threshold, tile_size=5, large_set=large_set), expected
    )


def test_identical_sets_are_deduplicated_before_comparison_without_losing_pairs(
    spark, monkeypatch
):
    sets = {n: set(["abcd", "abcde", "abce", "xy"][n % 7 % 4]) for n in range(40)} | {
        40: {"z"}
    }
    rows = [(item, value) for item, values in sets.items() for value in values]
    original_similar_sets = set_pairs._similar_sets
    compared_items = set()

    def spy_similar_sets(sized_df, *args):
        compared_items.update(row.item for row in sized_df.collect())
        return original_similar_sets(sized_df, *args)

    monkeypatch.setattr(set_pairs, "_similar_sets", spy_similar_sets)
    pairs_df = similar_pairs(
        spark.createDataFrame(rows, "item int, value string"), 0.7, tile_size=4
    )
    assert_same_rows(
        pairs_df, [pair for pair in compute_pairwise_overlaps(sets) if pair[3] >= 0.7]
    )
    assert compared_items == {0, 1, 2, 3, 40}


def test_value_shared_by_all_sets_does_not_cause_join_explosion(spark):
    """A self-join on the common value would produce five billion pairs."""
    rare_value_expr = "string(greatest(id, 1))"
    members_df = spark.range(100_000).selectExpr(
        "id AS item", f"explode(array('all', {rare_value_expr})) AS value"
    )
    assert_same_rows(overlapping_pairs(members_df), [(0, 1, 2)])
    assert_same_rows(similar_pairs(members_df, 0.6), [(0, 1, 2, 1.0)])
