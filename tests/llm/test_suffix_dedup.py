import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import create_corpus_df, generate_text, collect_records
from tests.support import assert_same_rows, collect_tuples
from vigilake.llm import arrays, suffix_arrays
from vigilake.llm.frames import materialize_to_scratch
from vigilake.llm.suffix_dedup import (
    SHARD_BYTES,
    Sharding,
    SuffixIndex,
    extend_index,
    plan_sharding,
    remove_repeats,
    build_suffix_blocks,
)
from vigilake.session import session_settings

NO_HOT_ANCHORS = np.empty(0, np.int64)


def assert_matches_brute_force(deduped_dfs, rows, length=50):
    actual = [
        (
            row["doc_id"],
            [(span["start"], span["end"]) for span in row["removed"]],
            row["kept"],
        )
        for df in deduped_dfs
        for row in collect_records(df)
    ]
    expected = plain.remove_duplicate_substrings(rows, length)
    assert_same_rows(
        actual, [(doc_id, *result) for (doc_id, _), result in zip(rows, expected)]
    )


def generate_overlapping_texts(rng: random.Random, count: int) -> list[tuple]:
    """Generate rows with shuffled IDs and shared substrings, from just below the minimum length to well above it."""
    source = generate_text(rng, 500)

    def sample_fragment():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([45, 48, 49, 50, 51, 70, 300])
        ] + generate_text(rng, 3)

    doc_ids = rng.sample(range(-count, count), count)
    return [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randint(1, 4))))
        for doc_id in doc_ids
    ]


def test_removes_duplicate_substrings_and_handles_edge_cases(spark):
    rng = random.Random(1)
    rows = generate_overlapping_texts(rng, 200)
    long_text = generate_text(rng, 40_000, "east")
    repeated_text = generate_text(rng, 30, "south")
    rows += [
        (500, None),
        (501, ""),
        (None, rows[0][1]),
        rows[5],
        rows[5],
        (rows[6][0], rows[7][1]),
    ]
    rows += [
        (502, long_text),
        (2**62, long_text[70_000:90_000]),
        (503, repeated_text + repeated_text),
    ]
    rows += [
        (504, "a" * 50),
        (505, "b" + "a" * 200_000),
        (506, "ab " * 30),
        (507, "ab " * 9000),
    ]
    rows += [
        (508, "x" * 30),
        (509, "y" * 30),
        (510, "x" * 30 + "y" * 30),
        (511, "\0" * 49),
    ]
    deduped_df = remove_repeats(
        create_corpus_df(spark, rows, "kept", "key", "spans", "row"), shard_bytes=50_000
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "key",
        "spans",
        "row",
        "removed",
        "kept",
    ]
    assert_matches_brute_force([deduped_df], rows)


def test_common_phrase_does_not_skew_shards(spark):
    rng = random.Random(2)
    phrase = " All rights reserved, and none of them waived "
    rows = [
        (i, generate_text(rng, 6) + phrase + generate_text(rng, 6)) for i in range(1200)
    ]
    docs = create_corpus_df(spark, rows)
    sharding = plan_sharding(docs, shard_bytes=15_000)
    deduped_df, index = extend_index(SuffixIndex(sharding), docs, batches=2)
    assert len(sharding.hot_anchors) > 0
    sizes = [size for (size,) in collect_tuples(index.levels.select("size"))]
    assert max(sizes) < 1.5 * np.mean(sizes)
    assert_matches_brute_force([deduped_df], rows)


def test_levels_merge_in_powers_of_two_across_incremental_runs(spark):
    rows = sorted(generate_overlapping_texts(random.Random(3), 150))
    index = SuffixIndex(plan_sharding(create_corpus_df(spark, rows), length=32))
    deduped_dfs = []
    for start, num_batches, expected_levels in [
        (0, 3, [2, 1]),
        (50, 1, [4]),
        (100, 3, [4, 2, 1]),
    ]:
        deduped_df, index = extend_index(
            index, create_corpus_df(spark, rows[start : start + 50]), num_batches
        )
        deduped_dfs.append(deduped_df)
        shard_levels_df = (
            index.levels.where("shard = 0").orderBy("turn").select("batches")
        )
        assert [
            batch_count for (batch_count,) in collect_tuples(shard_levels_df)
        ] == expected_levels
    assert_matches_brute_force(deduped_dfs, rows, length=32)


def test_multi_stage_shuffle_preserves_results(spark):
    rng = random.Random(4)
    phrase = " All rights reserved, and none of them waived "
    rows = [
        (i, generate_text(rng, 6) + phrase + generate_text(rng, 6))
        for i in range(1000, 1600)
    ]
    rows = sorted(
        rows
        + generate_overlapping_texts(rng, 150)
        + [rows[0], (2000, "ab " * 900), (2001, "ab " * 40)]
    )
    sharding = replace(
        plan_sharding(create_corpus_df(spark, rows), shard_bytes=15_000),
        shards=22,
        fan_out=3,
    )
    assert sharding.reaches() == [9, 3, 1] and len(sharding.hot_anchors) > 0
    first_df, index = extend_index(
        SuffixIndex(sharding), create_corpus_df(spark, rows[:400]), batches=3
    )
    second_df, _ = extend_index(index, create_corpus_df(spark, rows[400:]), batches=2)
    assert_matches_brute_force([first_df, second_df], rows)


@pytest.mark.parametrize(("terabytes", "hops"), [(0, 1), (0.03, 1), (1, 2), (100, 2)])
def test_shuffle_stages_respect_fan_out_limit(terabytes, hops):
    sharding = Sharding(50, int(terabytes * 1e12) // SHARD_BYTES + 1, NO_HOT_ANCHORS)
    shard_range_sizes = np.array([sharding.shards, *sharding.reaches()])
    assert (len(shard_range_sizes) - 1, shard_range_sizes[-1]) == (hops, 1)
    assert (shard_range_sizes[:-1] <= shard_range_sizes[1:] * sharding.fan_out).all()


def test_multi_stage_shuffle_deduplicates_passage_shared_by_all_tasks(spark):
    passage = generate_text(random.Random(5), 200)
    docs = spark.range(0, 24, 1, 24).selectExpr(
        "id doc_id", "0L digest", f"'{passage}' text"
    )

    def get_total_block_size(fan_out: int) -> int:
        blocks_df = build_suffix_blocks(
            docs, Sharding(50, 9, NO_HOT_ANCHORS, fan_out), [23]
        )
        return blocks_df.where("keys IS NOT NULL").groupBy().sum("size").first()[0]

    assert get_total_block_size(fan_out=9) == 24 * get_total_block_size(fan_out=3)


def test_suffix_blocks_are_independent_of_input_order(spark):
    docs = create_corpus_df(
        spark, generate_overlapping_texts(random.Random(6), 100)
    ).selectExpr("*", "0L AS digest")
    sharding = Sharding(50, 9, NO_HOT_ANCHORS, fan_out=3)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        results = [
            collect_tuples(
                build_suffix_blocks(
                    materialize_to_scratch(docs.coalesce(1).sort(sort_col)),
                    sharding,
                    [0, 100],
                )
            )
            for sort_col in ("doc_id", "text")
        ]
    assert_same_rows(*results)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "\0", "ab" * 5, "a" * 9, "é" * 7]), max_size=12)
    )
)
def test_single_suffix_array_matches_brute_force_on_periodic_texts(pieces):
    rows = list(enumerate(map("".join, pieces)))
    data, offsets = arrays.flatten_bytes(
        pa.array([text for _, text in rows] + ["#" * 20])
    )
    doc_keys = np.column_stack([np.arange(len(rows) + 1)] * 2)
    batch = suffix_arrays.suffix_array(
        *suffix_arrays.extract_entries(data, offsets, doc_keys, 20)
    )
    spans = suffix_arrays.merge_spans(suffix_arrays.find_long_matches(batch, [], 20)[0])
    expected = enumerate(plain.remove_duplicate_substrings(rows, 20))
    assert spans[:, 1:].tolist() == [
        [i, *span] for i, (doc_spans, _) in expected for span in doc_spans
    ]


def test_handles_empty_input_and_rejects_invalid_length(spark):
    assert collect_records(remove_repeats(create_corpus_df(spark, []))) == []
    with pytest.raises(ValueError, match="length"):
        remove_repeats(create_corpus_df(spark, []), length=5)
