import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    create_corpus_df,
    generate_text,
)
from vigilake.llm.queries import TOKENIZER_FILE

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline(spark, dataset_dir, rows, benchmark_rows):
    docs = create_corpus_df(
        spark, rows, "key", "score", "spans", "ids", schema=DOCUMENTS_SCHEMA
    )
    docs.write.parquet(f"{dataset_dir}/documents.parquet")
    benchmark = create_corpus_df(
        spark, benchmark_rows, schema="item_id long, text string"
    )
    benchmark.write.parquet(f"{dataset_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(dataset_dir))


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 8
    clean_rows = [
        (i, generate_text(rng, 80, lang), lang, "web", None)
        for i, lang in enumerate(languages)
    ]
    clean_rows += [
        (None, generate_text(rng, 50), None, None, None),
        (30, generate_text(rng, 60_000), "north", "web", 1),
    ]
    benchmark_text = generate_text(rng, 20)
    filler = generate_text(rng, 60)
    # The email address is synthetic test data.
    pii_row = (40, f"{filler} ann@mail.example", "north", "web", 0)
    rejected_texts = [
        None,
        "",
        "12 34",
        "未知的文字",
        clean_rows[0][1] + " ",
        f"{generate_text(rng, 30)} {benchmark_text}",
    ]
    rows = [
        *clean_rows,
        clean_rows[1],
        pii_row,
        *((i, t, None, "web", 0) for i, t in enumerate(rejected_texts, 50)),
    ]

    result = run_pipeline(spark, tmp_path, rows, [(1, benchmark_text)])
    expected = {row[0]: row[1] for row in clean_rows} | {40: f"{filler} [EMAIL]"}
    actual = collect_by_doc_id(result)
    assert result.count() == len(expected)
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    for row in actual.values():
        assert row["ids"] == tokenizer.encode(row["text"], add_special_tokens=False).ids
        assert (row["n_tokens"], row["n_chars"]) == (len(row["ids"]), len(row["text"]))
        assert row["key"] == row["score"] == row["spans"] == "extra"


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).count() == 0
