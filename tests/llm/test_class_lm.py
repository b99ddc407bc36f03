import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpora import create_corpus_df, generate_text, collect_records
from tests.support import assert_same_rows, collect_tuples
from vigilake.llm.class_lm import Settings, score_documents, train_and_score
from vigilake.llm.word_classes import (
    END,
    FIRST_CLASS,
    RARE,
    cluster_words,
    exchange_clustering,
)

# Small enough that most words are neither seed words nor in the lookup table sent to tasks.
SMALL_SETTINGS = Settings(n_classes=8, seed_words=12, lookup_bytes=600)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    regular_rows = [
        (i, generate_text(rng, 40, ["north", "south"][i % 2])) for i in range(90)
    ]
    edge_case_rows = [
        (100, None),
        (101, ""),
        (102, " \t\v"),
        (None, "LA  La la É"),
        (104, "la " * 200_000),
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        regular_rows[1],
        regular_rows[1],
        (105, "never-seen " + "x" * 5000),
    ]


@pytest.fixture(scope="module")
def trained(spark, rows):
    docs = create_corpus_df(spark, rows, "score", "learned", "row", "word")
    return train_and_score(docs, ~(F.col("doc_id") % 5).eqNullSafe(0), SMALL_SETTINGS)


def test_token_counts_and_unigram_scores_match_reference(rows, trained):
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 5]
    expected = plain.unigram_scores(train_texts, [text for _, text in rows])
    assert_same_rows(
        trained[1].select("doc_id", "n_tokens", "n_known", "unigram_score"),
        [(doc_id, *metrics) for (doc_id, _), metrics in zip(rows, expected)],
    )


def test_scores_combine_transition_and_emission_probabilities(spark, rows, trained):
    model, scores = trained
    vocabulary = {
        row["word"]: (row["count"], row["word_class"])
        for row in collect_records(model.vocabulary)
    }

    def compute_score(text):
        history, log_prob = (END, END), 0.0
        for word in [*plain.split_on_whitespace(text), b""]:
            weight, word_class = vocabulary.get(word, (model.unknown_weight, RARE))
            emission = weight / model.class_weights[word_class]
            log_prob += math.log10(model.transitions[(*history, word_class)] * emission)
            history = (history[1], word_class)
        return log_prob

    expected = [(doc_id, compute_score(text)) for doc_id, text in rows]
    for scored in (scores, score_documents(create_corpus_df(spark, rows), model)):
        assert_same_rows(scored.select("doc_id", "score"), expected)


def test_next_word_probabilities_sum_to_one_for_every_history(trained):
    model = trained[0]
    emission_totals = np.zeros(SMALL_SETTINGS.n_classes)
    emission_totals[RARE] = model.unknown_weight
    for row in collect_records(model.vocabulary):
        emission_totals[row["word_class"]] += row["count"]
    assert np.allclose(
        model.transitions @ (emission_totals / np.maximum(model.class_weights, 1)), 1
    )


def test_exchange_clustering_reaches_local_optimum():
    bigrams = np.random.default_rng(2).poisson(
        np.random.default_rng(3).gamma(0.3, 20, (14, 14))
    )

    def compute_log_likelihood(classes):
        class_bigrams = np.eye(6)[classes].T @ bigrams @ np.eye(6)[classes]
        n_log_n = [
            (n * np.log(np.maximum(n, 1))).sum()
            for n in (class_bigrams, class_bigrams.sum(axis=0))
        ]
        return n_log_n[0] - 2 * n_log_n[1]

    classes, _ = exchange_clustering(bigrams.astype(float), 6)
    for word, target_class in itertools.product(range(1, 13), range(FIRST_CLASS, 6)):
        reassigned = np.where(np.arange(14) == word, target_class, classes)
        assert (
            compute_log_likelihood(reassigned) <= compute_log_likelihood(classes) + 1e-4
        )


def test_non_seed_words_cluster_by_syntactic_role(tuned_session):
    rng = random.Random(4)
    vocab_size_by_role = {"d": 3, "n": 40, "v": 30}

    def sample_word(role):
        ranks = range(1, vocab_size_by_role[role] + 1)
        return role + str(rng.choices(ranks, [1 / rank for rank in ranks])[0])

    texts = [(i, " ".join(map(sample_word, "dnv" * 8))) for i in range(300)]
    session = tuned_session({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    vocabulary = collect_records(
        cluster_words(create_corpus_df(session, texts), n_classes=5, seed_words=12)
    )
    role_class_pairs = {
        (row["word"][:1], row["word_class"]) for row in vocabulary if row["word"]
    }
    assert (
        len(role_class_pairs)
        == len({word_class for _, word_class in role_class_pairs})
        == 3
    )
    counts = Counter(
        word for _, text in texts for word in [*plain.split_on_whitespace(text), b""]
    )
    assert sorted((row["word"], row["count"]) for row in vocabulary) == sorted(
        counts.items()
    )


def test_handles_empty_training_corpus(spark):
    model, scores = train_and_score(
        create_corpus_df(spark, []), settings=SMALL_SETTINGS
    )
    assert scores.count() == 0
    ((n_tokens, n_known, unigram_score, score),) = collect_tuples(
        score_documents(create_corpus_df(spark, [(1, "a b")]), model).drop(
            "doc_id", "perplexity"
        )
    )
    assert (n_tokens, n_known, unigram_score) == (3, 0, 0.0)
    assert score == pytest.approx(3 * math.log10(0.5))
