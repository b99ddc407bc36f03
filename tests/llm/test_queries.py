"""Compare the built-in queries with reference implementations on the sample corpus."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.corpora import collect_by_doc_id
from tests.support import assert_same_rows, read_rows, collect_tuples
from vigilake.llm import queries


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def rows(small_dir) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]


def held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, small_dir, rows
):
    training_texts = [text for doc_id, text in rows if not held_out(doc_id, 7)]
    total_tokens = sum(
        len(plain.split_on_whitespace(text)) + 1 for text in training_texts
    )
    expected = plain.unigram_scores(training_texts, [text for _, text in rows])
    actual = collect_tuples(queries.class_model_scores(spark, small_dir))
    assert_same_rows(
        [row[:6] for row in actual],
        [
            (i, held_out(i, 7), n, known, total_tokens, score)
            for (i, _), (n, known, score) in zip(rows, expected)
        ],
    )
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (queries.personal_data_report, plain.PII_PATTERNS),
        (queries.secret_report, plain.SECRET_PATTERNS),
    ],
)
def test_span_reports_match_reference(spark, small_dir, rows, query, kinds):
    actual = collect_by_doc_id(query(spark, small_dir))
    for doc_id, text in rows:
        spans = plain.find_spans(text, kinds)
        counts, span_strings = Counter(s[0] for s in spans), [
            ":".join(map(str, s)) for s in spans
        ]
        assert all(actual[doc_id][f"n_{kind}"] == counts[kind] for kind in kinds)
        assert actual[doc_id]["base_sha256"] == plain.sha256(",".join(span_strings))
        assert set(span_strings) <= set(actual[doc_id]["spans"].split(","))
        assert span_strings or not actual[doc_id]["spans"]


def test_repeated_passage_report_matches_reference(spark, small_dir, rows):
    assert_same_rows(
        queries.repeated_passage_report(spark, small_dir),
        [
            (
                i,
                len(text.encode()),
                sum(end - start for start, end in spans),
                len(spans),
                plain.sha256(deduped_text),
            )
            for (i, text), (spans, deduped_text) in zip(
                rows, plain.remove_duplicate_substrings(rows)
            )
        ],
    )


def test_simhash_groups_match_reference(spark, small_dir, rows):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in rows}
    groups = plain.find_connected_components(list(fingerprints.values()))
    cluster_ids = {
        f: min(i for i in fingerprints if fingerprints[i] in group)
        for f, group in groups.items()
    }
    expected = [(i, f"{f:016x}", cluster_ids[f]) for i, f in fingerprints.items()]
    assert_same_rows(queries.simhash_groups(spark, small_dir), expected)


def test_token_round_trips_match_reference(spark, small_dir, rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = np.array(token_ids, "<u4").tobytes(), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append((doc_id, len(token_ids), *map(plain.sha256, hash_inputs)))
    assert_same_rows(queries.token_round_trips(spark, small_dir), expected)


def test_contamination_report_matches_reference(spark, small_dir, rows):
    benchmark_items = [
        (row["item_id"], row["text"]) for row in read_rows(small_dir, "benchmark")
    ]
    expected = plain.compute_contamination([text for _, text in rows], benchmark_items)
    assert any(hits for _, hits, _, _ in expected)
    assert_same_rows(
        queries.contamination_report(spark, small_dir),
        [
            (
                i,
                n,
                hits,
                len(item_ids),
                plain.sha256(",".join(item_ids)),
                hits > 0 and 20 * hits >= n,
                near_hits,
            )
            for (i, _), (n, hits, near_hits, item_ids) in zip(rows, expected)
        ],
    )


@pytest.mark.parametrize(
    ("query", "answer", "table", "truth"),
    [
        (queries.quality_scores, "predicted", "labels", "quality"),
        (queries.language_predictions, "lang_pred", "documents", "lang"),
    ],
)
def test_accuracy_on_held_out_documents(spark, data_dir, query, answer, table, truth):
    predictions = collect_by_doc_id(query(spark, data_dir))
    assert all(
        row["held_out"] == held_out(doc_id, 4) for doc_id, row in predictions.items()
    )
    held_out_rows = [
        row for row in read_rows(data_dir, table) if held_out(row["doc_id"], 4)
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]][answer] == row[truth] for row in held_out_rows]
        )
        >= 0.95
    )


def test_recall_of_embedding_neighbours(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    expected = plain.find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    actual = collect_tuples(queries.embedding_neighbours(spark, data_dir))
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
