import random

import pytest

from tests.llm import plain
from tests.llm.corpora import create_corpus_df, generate_text
from tests.support import assert_same_rows, collect_tuples
from vigilake.llm.decontamination import (
    find_benchmark_matches,
    measure_contamination,
    drop_contaminated,
    index_corpus,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(report, rows, benchmark_rows, window, slop):
    expected = plain.compute_contamination(
        [text for _, text in rows], benchmark_rows, window, slop
    )
    assert_same_rows(
        report.drop("digest"),
        [
            (row[0], *stats, stats[1] > 0 and 20 * stats[1] >= stats[0])
            for row, stats in zip(rows, expected)
        ],
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_brute_force_on_small_vocabulary_with_many_near_matches(spark, slop):
    rng = random.Random(slop)

    def sample_text(max_words):
        return "".join(
            rng.choices(
                ["a ", "B,", "b\n", "é_", "É-", "7 "], k=rng.randint(0, max_words)
            )
        )

    rows = [(i, sample_text(40)) for i in range(150)]
    benchmark_rows = [(i, sample_text(9) + "c") for i in range(12)]
    benchmark_rows += [(20, "7 7"), (20, "a a b"), (None, "é é é")]
    index = index_corpus(create_corpus_df(spark, rows), segment_bytes=700)
    report = measure_contamination(
        index, create_corpus_df(spark, benchmark_rows, schema=BENCHMARK_SCHEMA), 4, slop
    )
    assert_matches_brute_force(report, rows, benchmark_rows, 4, slop)


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark, tmp_path):
    rng = random.Random(3)
    benchmark_text = generate_text(rng, 13, "south")
    filler = generate_text(rng, 247)
    halves = benchmark_text.split()[:6], benchmark_text.split()[6:]
    benchmark_rows = [
        (9, benchmark_text),
        (10, benchmark_text),
        (10, benchmark_text),
        (11, None),
        (12, "?!"),
        (13, "go " * 500),
    ]
    rows = [
        (1, f"{filler} {benchmark_text}"),
        (2, f"{filler} more {benchmark_text}"),
        (3, None),
        (4, ""),
    ]
    rows += [(5, " ".join(halves[0])), (6, " ".join(halves[1])), (7, "go " * 50_000)]
    rows += [
        (8, benchmark_text),
        (8, benchmark_text),
        (8, filler),
        (None, benchmark_text),
    ]
    docs = create_corpus_df(spark, rows, "name", "key")
    benchmark = create_corpus_df(spark, benchmark_rows, "term", schema=BENCHMARK_SCHEMA)

    index_corpus(docs, path := str(tmp_path / "index"))
    assert_matches_brute_force(
        measure_contamination(spark.read.parquet(path), benchmark),
        rows,
        benchmark_rows,
        13,
        2,
    )
    clean_rows = [(*rows[i], "extra", "extra") for i in (1, 2, 3, 4, 5, 9)]
    assert_same_rows(drop_contaminated(docs, benchmark), clean_rows)


def test_reports_word_offsets_for_matches(spark):
    index = index_corpus(
        create_corpus_df(spark, [(1, "so one two three four, or one and two three")])
    )
    benchmark = create_corpus_df(
        spark, [(7, "One two three four")], schema=BENCHMARK_SCHEMA
    )
    matches = find_benchmark_matches(index, benchmark, window=3, slop=1)
    assert_same_rows(
        matches.select("name.doc_id", "item", "exact", "start", "end"),
        [(1, "7", True, 1, 5), (1, "7", False, 6, 10)],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows, empty_rows = [(1, "a b")], []
    empty_index = index_corpus(create_corpus_df(spark, empty_rows))
    assert (
        collect_tuples(
            measure_contamination(
                empty_index, create_corpus_df(spark, rows, schema=BENCHMARK_SCHEMA)
            )
        )
        == []
    )
    assert (
        collect_tuples(
            drop_contaminated(
                create_corpus_df(spark, rows),
                create_corpus_df(spark, empty_rows, schema=BENCHMARK_SCHEMA),
            )
        )
        == rows
    )
