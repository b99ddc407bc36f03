import random

import pytest

from tests.llm import plain
from tests.llm.corpora import create_corpus_df, generate_text
from tests.support import assert_same_rows, collect_tuples
from vigilake.llm.simhash import (
    near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [generate_text(rng, 30) for _ in range(20)]
    mutated_words = generate_text(rng, 400).split()
    for _ in range(40):
        mutated_words[rng.randrange(400)] = generate_text(rng, 1, "south")
        texts.append(" ".join(mutated_words))
    texts += [None, "", " \n", "one", "One\tTWO", "one two", "a b c d"]
    texts += [generate_text(rng, 70_000), texts[0]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    null_id_rows = [(None, texts[5]), (None, "alone without any id")]
    return [*rows, rows[0], rows[0], *null_id_rows, (1, "same id")]


def expected_cluster_ids(rows) -> list[int | None]:
    fingerprints = [plain.simhash(text) for _, text in rows]
    groups = plain.find_connected_components(fingerprints)
    doc_ids = [doc_id for doc_id, _ in rows]
    member_ids = (
        {i for i, other_fp in zip(doc_ids, fingerprints) if other_fp in groups[fp]}
        for fp in fingerprints
    )
    return [min(group - {None}, default=None) for group in member_ids]


def test_groups_match_brute_force(spark, rows):
    groups = collect_tuples(
        near_duplicate_groups(create_corpus_df(spark, rows, "fingerprint", "key"))
    )
    cluster_ids = expected_cluster_ids(rows)
    expected = [
        (i, plain.simhash(text), cluster_id)
        for (i, text), cluster_id in zip(rows, cluster_ids)
    ]
    assert_same_rows(
        [(i, fp % 2**64, cluster_id) for i, fp, cluster_id in groups], expected
    )
    assert (
        len({fp for _, fp, _ in groups})
        > len({cluster_id for *_, cluster_id in groups}) + 10
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    deduped_df = drop_near_duplicates(create_corpus_df(spark, rows, "copy", "row"))
    expected = {
        row
        for row, cluster_id in zip(rows, expected_cluster_ids(rows))
        if row[0] == cluster_id
    }
    assert_same_rows(deduped_df, [(*row, "extra", "extra") for row in expected])


@pytest.mark.parametrize("distance", range(5))
def test_edges_produce_expected_connected_components(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1}
    for base_fp in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(6):
            flipped_bits = rng.sample(
                [0, 1, 7, 30, 31, 32, 50, 62, 63], rng.randint(0, distance + 1)
            )
            fingerprints.add(base_fp ^ sum(1 << bit for bit in flipped_bits))
    signed_fingerprints = [fp - (fp >> 63 << 64) for fp in fingerprints]
    fingerprints_df = create_corpus_df(
        spark, [(fp,) for fp in signed_fingerprints], schema="fingerprint long"
    )

    groups = {fp: frozenset([fp]) for fp in signed_fingerprints}
    for src, dst in collect_tuples(near_duplicate_edges(fingerprints_df, distance)):
        groups |= dict.fromkeys(merged := groups[src] | groups[dst], merged)
    assert groups == plain.find_connected_components(signed_fingerprints, distance)


def test_handles_empty_input(spark):
    assert collect_tuples(near_duplicate_groups(create_corpus_df(spark, []))) == []
