"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random

from tests.llm import plain
from tests.llm.corpora import (
    collect_by_doc_id,
    create_corpus_df,
    collect_records,
    uses_python_udf,
)
from vigilake.llm.pii import find_pii, redact_pii

FRAGMENTS = [
    *(
        "a.b",
        "@",
        "x.org",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "_",
        "é",
        "😀",
        "\n",
        "﻿",
        "%",
        "7",
    ),
    *(
        "ann@mail.example",
        "10.0.0.255",
        "1.2.3.256",
        "0000000000001.2.3.4",
        "+1 (555) 010-9999",
    ),
    *(
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "000000000000",
        "99999999999.1.1.1",
    ),
]


def get_span_offsets(row: dict, base: bool) -> list[tuple]:
    return [
        (s["kind"], s["start"], s["end"]) for s in row["spans"] if s["base"] == base
    ]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(1500)]
    rows = [*enumerate([*texts, None, "a@b.c_d@e.f"]), (None, texts[3]), (3, texts[3])]
    pii_df = find_pii(create_corpus_df(spark, rows, "spans", "start", "value"))
    assert pii_df.columns == ["doc_id", "text", "start", "value", "spans"]
    assert not uses_python_udf(pii_df)
    results = collect_records(pii_df)
    assert len(results) == len(rows)
    for row in results:
        assert get_span_offsets(row, base=True) == plain.find_spans(
            row["text"], plain.PII_PATTERNS
        ), row["text"]


def test_checksums_and_context_determine_extra_spans_and_scores(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.85)],
        "IBAN BE68539007547034 BIC": [("iban", 1.0)],
        "pay GB82 WEST 1234 5698 7654 33": [],
        "my SSN is 123-45-6789": [("ssn", 0.75)],
        "my SSN is 000-45-6789": [],
        "part 123-45-6789": [],
        "ssn" + " " * 40 + "123-45-6789": [],
        "social insurance 046 454 286": [("sin", 0.65)],
        "social insurance 046 454 287": [],
        "(212) 555-0142 is the phone": [("local_phone", 0.65)],
        "call about order 212-555-0142": [],
        "server 10.1.2.3": [("ip", 0.95)],
        "version 10.1.2.3": [("ip", 0.3)],
    }
    for row in collect_records(
        find_pii(create_corpus_df(spark, list(enumerate(cases))))
    ):
        assert [(s["kind"], s["score"]) for s in row["spans"]] == cases[
            row["text"]
        ], row["text"]


def test_handles_long_tokens_and_many_spans(spark):
    texts = [
        "1" * 500_000,
        "a" * 500_000 + " @",
        "x@y" + ".z" * 200_000,
        "é 1.2.3.4 " * 30_000,
    ]
    docs = create_corpus_df(spark, list(enumerate(texts)))
    results = collect_by_doc_id(find_pii(docs))
    assert results[0]["spans"] == results[1]["spans"] == []
    assert get_span_offsets(results[2], base=True) == [("email", 0, 400_003)]
    assert get_span_offsets(results[3], base=True) == [
        ("ip", i + 2, i + 9) for i in range(0, 300_000, 10)
    ]
    assert collect_by_doc_id(redact_pii(docs))[3]["text"] == "é [IP] " * 30_000


def test_redaction_masks_overlaps_once_and_preserves_other_text(spark):
    cases = {
        "﻿😀 ann@mail.example,﻿10.0.0.1.": "﻿😀 [EMAIL],﻿[IP].",
        "root@10.0.0.1 +1 555 010 9999": "[EMAIL] [PHONE]",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted = collect_by_doc_id(
        redact_pii(create_corpus_df(spark, list(enumerate(cases)), "spans"))
    )
    assert [redacted[i]["text"] for i in range(len(cases))] == list(cases.values())
    assert redacted[0]["spans"] == "extra"


def test_handles_empty_input(spark):
    assert collect_records(find_pii(create_corpus_df(spark, []))) == []
