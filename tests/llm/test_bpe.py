import json
import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    create_corpus_df,
    generate_text,
    collect_records,
)
from vigilake.errors import UnsupportedFormatError
from vigilake.llm.bpe import Vocabulary, decode_documents, encode_documents
from vigilake.llm.queries import TOKENIZER_FILE

FRAGMENTS = [
    *(
        "it's",
        "'LL",
        "''re",
        "12",
        "½",
        "ΟΔΟΣ",
        "İ",
        "é",
        "́",
        "ſ",
        "中文",
        "😀",
        "\0",
    ),
    *(" ", " ", "\u0085", "\x1c", "​", "\r\n", "</w>", "!!!!", "....", "aaaa", "haha"),
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "<|",
        "international",
        "ization",
    ),
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(path) -> Vocabulary:
    return Vocabulary(path)


def assert_matches_reference_tokenizer(
    docs, path: str, vocabulary: Vocabulary
) -> list[dict]:
    tokenizer = Tokenizer.from_file(path)
    results = collect_records(
        decode_documents(encode_documents(docs, vocabulary), vocabulary)
    )
    for row in results:
        expected_ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == expected_ids, row["text"][:80]
        assert row["decoded"] == tokenizer.decode(
            expected_ids, skip_special_tokens=False
        )
    return results


def test_matches_reference_on_edge_case_texts_and_rows(spark, path, vocabulary):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(1500)]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(200)) for _ in range(50)
    ]
    texts += [
        generate_text(rng, 30_000, lang).replace(" ", sep)
        for lang in SYLLABLES
        for sep in ("", " ")
    ]
    texts += ["a" * 100_001, None, " ".join(vocabulary.spellings).replace("</w>", "")]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    results = assert_matches_reference_tokenizer(
        create_corpus_df(spark, rows, "ids", "decoded"), path, vocabulary
    )
    assert len(results) == len(rows)


def test_matches_reference_on_latin_characters_in_varied_contexts(
    spark, path, vocabulary
):
    templates = (
        "{0}",
        "{0}{0}.",
        "a{0}",
        "{0}b,",
        "Ab{0}!",
        "{0}?!",
        ";{0}",
        "{0}'s",
        "{0}\u0301:",
    )
    rows = [
        (code_point, " ".join(templates).format(chr(code_point)))
        for code_point in range(0x300)
    ]
    assert_matches_reference_tokenizer(create_corpus_df(spark, rows), path, vocabulary)


@pytest.mark.parametrize("normalizer", [None, {"type": "NFD"}])
def test_matches_reference_with_cased_tokenizer(spark, path, tmp_path, normalizer):
    with open(path, encoding="utf-8") as file:
        spec = json.load(file) | {"normalizer": normalizer}
    (custom_path := tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    docs = create_corpus_df(spark, [(1, "Word word, WORD. Été été! straße")])
    assert_matches_reference_tokenizer(
        docs, str(custom_path), Vocabulary(str(custom_path))
    )


def test_matches_reference_with_random_merges_and_unreachable_tokens(
    spark, path, tmp_path
):
    rng = random.Random(2)
    tokens = ["a", "b", "a</w>", "b</w>"]
    merges = []
    while len(merges) < 80:
        left, right = rng.choices(tokens, [1 / len(token) for token in tokens], k=2)
        if not left.endswith("</w>") and left + right not in tokens:
            merges.append([left, right])
            tokens.append(left + right)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file) | {"added_tokens": []}
    spec["model"] |= {
        "vocab": {token: i for i, token in enumerate(tokens)},
        "merges": merges,
    }
    (custom_path := tmp_path / "tokenizer.json").write_text(json.dumps(spec))

    rows = [(i, "".join(rng.choices("ab", k=rng.randint(1, 40)))) for i in range(3000)]
    assert 0 in Vocabulary(str(custom_path)).lengths
    assert_matches_reference_tokenizer(
        create_corpus_df(spark, rows), str(custom_path), Vocabulary(str(custom_path))
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    rows = [(1, None), (2, []), (3, [320, None, -1, 10**6, 49407])]
    encoded = create_corpus_df(spark, rows, schema="doc_id long, ids array<long>")
    decoded = collect_by_doc_id(decode_documents(encoded, vocabulary))
    assert [decoded[i]["decoded"] for i in (1, 2, 3)] == ["", "", "a</w> <|endoftext|>"]


def test_handles_empty_input_and_rejects_unsupported_model(spark, path, vocabulary):
    assert (
        assert_matches_reference_tokenizer(
            create_corpus_df(spark, []), path, vocabulary
        )
        == []
    )
    with pytest.raises(UnsupportedFormatError):
        Vocabulary(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))
