"""Tests for secret scanning. All keys and passwords are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpora import (
    collect_by_doc_id,
    create_corpus_df,
    collect_records,
    uses_python_udf,
)
from vigilake.llm.secret_scan import (
    CHARACTER_CLASSES,
    AllowList,
    find_secrets,
    max_window_entropy,
)

HIGH_ENTROPY_TOKEN = "q7Zp2LxV9mKc4TbW1sYe8HnR5uJd"
FRAGMENTS = [
    *(
        "Password",
        "api_KEY",
        "apikey",
        "toKen",
        "toKen",
        "secret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "😀",
    ),
    *(
        "AKIA",
        "ABCDEF123456",
        "short",
        "long/enough.value",
        "0123abcd" * 2,
        "f" * 31,
        "\n",
    ),
]


def get_extra_spans(row: dict) -> list[tuple]:
    return [
        (s["kind"], row["text"][s["start"] : s["end"]])
        for s in row["spans"]
        if not s["base"]
    ]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(1500)]
    rows = [*enumerate([*texts, None]), (None, texts[3]), (3, texts[3])]
    secrets_df = find_secrets(create_corpus_df(spark, rows, "SPANS", "entropy"))
    assert secrets_df.columns == ["doc_id", "text", "entropy", "spans"]
    assert not uses_python_udf(secrets_df)
    results = collect_records(secrets_df)
    assert len(results) == len(rows)
    for row in results:
        base_spans = [
            (s["kind"], s["start"], s["end"]) for s in row["spans"] if s["base"]
        ]
        assert base_spans == plain.find_spans(row["text"], plain.SECRET_PATTERNS), row[
            "text"
        ]


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_max_window_entropy_matches_brute_force(spark, characters):
    def compute_entropy(window: str) -> float:
        return -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    window_size = characters.window
    alphabets = (rng.sample(characters.alphabet, rng.randint(1, 22)) for _ in range(60))
    tokens = [
        "".join(rng.choices(alphabet, k=window_size + extra))
        for extra, alphabet in enumerate(alphabets)
    ]
    entropy_df = create_corpus_df(spark, list(enumerate(tokens))).withColumn(
        "bits", max_window_entropy(F.col("text"), characters)
    )
    for row in collect_records(entropy_df):
        windows = (
            row["text"][i : i + window_size]
            for i in range(len(row["text"]) - window_size + 1)
        )
        assert row["bits"] == pytest.approx(
            max(map(compute_entropy, windows)), abs=1e-5
        )


def test_detects_high_entropy_tokens_unless_allowlisted(spark):
    padded_token = "a1" * 20_000 + HIGH_ENTROPY_TOKEN + "0" * 40
    cases = {
        f"é key {HIGH_ENTROPY_TOKEN}.": [("entropy_base64", HIGH_ENTROPY_TOKEN)],
        "9F86D081884C7D659A2FEAA0C55A": [
            ("entropy_hex", "9F86D081884C7D659A2FEAA0C55A")
        ],
        padded_token: [("entropy_base64", padded_token)],
        "a1" * 30: [],
        "TheQuickBrownFoxJumpsOverLazyDogs": [],
        "3f2504e0-4f89-41d3-9a0c-0305e82c3b71": [],
        f"EXAMPLE{HIGH_ENTROPY_TOKEN}": [],
        f"data:image/png;base64,{HIGH_ENTROPY_TOKEN}": [],
        "x" * 1_000_000: [],
    }
    docs = create_corpus_df(spark, list(enumerate(cases)))
    for row in collect_records(find_secrets(docs)):
        assert get_extra_spans(row) == cases[row["text"]], row["text"][:50]
    custom_results = collect_by_doc_id(
        find_secrets(docs.where("doc_id IN (0, 7)"), allowed=AllowList((), ("key ",)))
    )
    assert (get_extra_spans(custom_results[0]), get_extra_spans(custom_results[7])) == (
        [],
        [("entropy_base64", HIGH_ENTROPY_TOKEN)],
    )


def test_handles_empty_input(spark):
    assert collect_records(find_secrets(create_corpus_df(spark, []))) == []
