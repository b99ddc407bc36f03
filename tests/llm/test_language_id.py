import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    create_corpus_df,
    generate_text,
    collect_records,
)
from vigilake.llm.language_id import (
    code_lengths,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusions."""

    def iter_byte_contexts(sample: str):
        data = bytes(order) + sample.encode().lower()
        for i in range(order, len(data)):
            yield data[i], [data[i - depth : i] for depth in range(order, -1, -1)]

    counts_by_context = defaultdict(Counter)
    for sample in training_texts:
        for byte, contexts in iter_byte_contexts(sample):
            for context in contexts:
                counts_by_context[context][byte] += 1

    bits = 0.0
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    return [
        (i, generate_text(rng, 25, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 12)
    ]


@pytest.mark.parametrize("order", [0, 4])
def test_code_lengths_match_reference(spark, labelled, order):
    model = train_language_model(
        create_corpus_df(spark, labelled, schema=LABELLED_SCHEMA), order
    )
    texts = [
        "",
        "k",
        "La ко skvei",
        "",
        "zz\0 😀 tor",
        labelled[0][1],
        generate_text(random.Random(2), 30),
    ]
    docs = create_corpus_df(spark, list(enumerate(texts))).coalesce(1)
    for row in collect_records(
        docs.withColumn("bits", code_lengths(F.col("text"), model))
    ):
        training_sets = (
            [text for _, text, label in labelled if label == lang]
            for lang in model.trees
        )
        expected = [
            reference_code_length(training_texts, row["text"], order)
            for training_texts in training_sets
        ]
        assert row["bits"] == pytest.approx(expected)


def test_identifies_languages_of_unseen_texts_and_edge_cases(spark, labelled):
    rng = random.Random(3)
    noisy_rows = [
        (None, *labelled[0][1:]),
        (50, None, "void"),
        (51, "42", "void"),
        (52, "x", None),
    ]
    model = train_language_model(
        create_corpus_df(
            spark, [*labelled, *noisy_rows, labelled[1]], "lot", schema=LABELLED_SCHEMA
        )
    )
    assert list(model.trees) == sorted(SYLLABLES)

    rows = [
        (i, generate_text(rng, 6, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [(100, None, "und"), (101, "", "und"), (102, "12 !?", "und"), rows[0]]
    rows += [(None, generate_text(rng, 50, "east") * 12_000, "east")]
    docs = create_corpus_df(
        spark, [*rows, (103, "未知的文字", None)], "score", schema=LABELLED_SCHEMA
    )
    predictions = collect_records(identify_languages(docs, model))
    assert len(predictions) == len(rows) + 1
    for row in predictions:
        assert row["lang_pred"] == row["lang"] or row["lang"] is None
        assert (
            row["score"] > 0.99
            if row["lang"] in SYLLABLES
            else 0 <= row["score"] < 0.01
        )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows) - 3


def test_training_sample_is_bounded_and_covers_all_languages(spark, labelled):
    rows = [(i, chr(0x4E00 + i) * 10, "many") for i in range(500)] + [
        (900, "long " * 500, "one")
    ]
    docs = create_corpus_df(spark, rows, schema=LABELLED_SCHEMA)
    model = train_language_model(docs, order=2, sample_rows=40, sample_bytes=300)
    assert list(model.trees) == ["many", "one"]
    assert len(model.trees["many"][2].grams) <= 5 * 5


def test_handles_tied_scores_and_empty_input(spark):
    duplicate_docs = create_corpus_df(
        spark, [(1, "same text", "b"), (2, "same text", "a")], schema=LABELLED_SCHEMA
    )
    tied_row = collect_by_doc_id(
        identify_languages(duplicate_docs, train_language_model(duplicate_docs))
    )[1]
    assert (tied_row["lang_pred"], tied_row["score"]) == ("a", pytest.approx(0.5))

    empty_model = train_language_model(
        create_corpus_df(spark, [], schema=LABELLED_SCHEMA)
    )
    assert (
        collect_by_doc_id(identify_languages(duplicate_docs, empty_model))[1][
            "lang_pred"
        ]
        == "und"
    )
    assert filter_by_language_score(duplicate_docs, empty_model).count() == 2
    assert (
        collect_records(identify_languages(create_corpus_df(spark, []), empty_model))
        == []
    )
