import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_doc_id,
    create_corpus_df,
    generate_text,
    collect_records,
    uses_python_udf,
)
from vigilake.llm.quality import score_quality, text_statistics, train_quality
from vigilake.llm.rule_ensemble import fit_rules, lasso_logistic

LABELS_SCHEMA = "doc_id long, quality long"
# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text[:12] * 30,
]


def test_text_statistics_for_known_and_empty_text(spark):
    docs = create_corpus_df(spark, [(1, "Go go go go go!\n7 #\n7 #"), (2, "")])
    stats = collect_by_doc_id(
        docs.select("doc_id", text_statistics(F.col("text")).alias("of"))
    )
    assert stats[1]["of"] == pytest.approx(
        {
            "n_words": 9,
            "chars_per_word": 23 / 9,
            "repeated_words": 4 / 9,
            "repeated_triples": 0,
            "chars_per_line": 23 / 3,
            "repeated_lines": 1 / 3,
            "closed_lines": 1 / 3,
            "capitals": 1 / 23,
            "digits": 2 / 23,
            "stops": 0,
            "exclamations": 1 / 23,
            "symbols": 2 / 23,
        }
    )
    assert set(stats[2]["of"].values()) == {0}


def test_detects_unlabelled_corrupted_texts_and_scores_edge_cases(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(40, 120)) for _ in range(600)]
    rows = [
        (i, text if i % 4 else TEXT_CORRUPTIONS[i % 3](text))
        for i, text in enumerate(texts)
    ]
    rows += [
        (700, None),
        (701, ""),
        (None, texts[1]),
        rows[1],
        (702, generate_text(rng, 100_000)),
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(400)]
    labels += [(1, 1), (2, 0), (None, 0), (450, None), (451, 7), (9999, 0)]
    docs = create_corpus_df(spark, rows, "score", "quality", "n_words")

    model = train_quality(
        docs,
        create_corpus_df(spark, labels, "text", schema=LABELS_SCHEMA),
        sample_rows=350,
    )
    scored_df = score_quality(docs, model)
    assert not uses_python_udf(scored_df)
    assert 0 < len(model.weights) < 25 and " if " in str(model)
    assert scored_df.count() == len(rows)
    scores = collect_by_doc_id(scored_df)
    assert (
        np.mean([scores[i]["predicted"] == (i % 4 > 0) for i in range(400, 600)]) > 0.97
    )
    assert all(0 < row["score"] < 1 for row in scores.values())
    assert scores[700]["score"] == scores[701]["score"]
    assert scores[None]["score"] == scores[1]["score"]


def test_compiled_rules_capture_conjunction(spark):
    features = dict(zip("abc", np.random.default_rng(2).random((3, 3000))))
    labels = (features["a"] > 0.5) & (features["b"] <= 0.3)
    model = fit_rules(
        {name: column[:2000] for name, column in features.items()}, labels[:2000] * 1.0
    )
    rows = list(zip(range(3000), *(column.tolist() for column in features.values())))[
        2000:
    ]
    test_df = create_corpus_df(
        spark, rows, schema="doc_id long, a double, b double, c double"
    )
    results = collect_records(test_df.withColumn("p", model.probability(F.struct("*"))))
    for row in results:
        matched_weights = (
            w for rule, w in model.weights.items() if all(c.holds(row) for c in rule)
        )
        assert row["p"] == pytest.approx(
            1 / (1 + np.exp(-model.intercept - sum(matched_weights)))
        )
    assert (
        np.mean([(row["p"] > 0.5) == labels[row["doc_id"]] for row in results]) > 0.99
    )


def test_lasso_satisfies_optimality_conditions():
    rng, penalty = np.random.default_rng(3), 0.01
    design_matrix = np.column_stack([np.ones(2000), rng.random((2000, 30)) < 0.4])
    labels = (
        rng.random(2000)
        < 1 / (1 + np.exp(1 - 3 * design_matrix[:, 1] + 2 * design_matrix[:, 2]))
    ) * 1.0
    weights = lasso_logistic(design_matrix, labels, penalty)
    gradient = (
        (labels - 1 / (1 + np.exp(-design_matrix @ weights))) @ design_matrix / 2000
    )
    active_features = np.flatnonzero(weights)[1:]
    assert abs(gradient[0]) < 1e-4 and abs(gradient).max() < penalty + 1e-4
    assert np.allclose(
        gradient[active_features],
        penalty * np.sign(weights[active_features]),
        atol=1e-4,
    )
    assert {1, 2} <= set(active_features) and len(active_features) < 8


def test_handles_empty_labels_and_documents(spark):
    model = train_quality(
        create_corpus_df(spark, []), create_corpus_df(spark, [], schema=LABELS_SCHEMA)
    )
    assert collect_records(score_quality(create_corpus_df(spark, []), model)) == []
    (row,) = collect_records(
        score_quality(create_corpus_df(spark, [(1, "text")]), model)
    )
    assert (row["score"], row["predicted"]) == (0.5, 0)
