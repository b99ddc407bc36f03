"""Queries that run the corpus operators on a dataset and return compact results for comparing runs.

The dataset is a directory with ``documents``, ``benchmark``, ``labels`` and ``embeddings`` stored
as ``<name>.parquet``. Long outputs, such as token ids, are reported as SHA-256 digests.
"""

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm import (
    arrays,
    bpe,
    class_lm,
    decontamination,
    language_id,
    neighbours,
    pii,
    quality,
    secret_scan,
    simhash,
    suffix_dedup,
)
from vigilake.llm.frames import text_or_empty
from vigilake.operators.layout import repartition_small_input
from vigilake.sources.dataset import dataset_path
from vigilake.storage import files

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.verbatim(dataset_path(data_dir, name)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning a single small file so it is not processed by one task."""
    docs = read_table(spark, data_dir, "documents")
    path = dataset_path(data_dir, "documents")
    return (
        docs
        if files.is_folder(spark, path)
        else repartition_small_input(docs, files.size(spark, path))
    )


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the evaluation fold, one of ``n_folds`` folds.

    The fold depends only on the id, and a null id is never held out.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the end-of-word BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary(os.path.join(directory, TOKENIZER_FILE))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log probabilities from a class trigram model fit on 6/7 of the corpus."""
    model, scores = class_lm.train_and_score(
        read_documents(spark, data_dir), ~held_out(7)
    )
    return scores.select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts per base kind, and all spans."""
    kinds = [recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.base]
    return _span_report(pii.find_pii(read_documents(spark, data_dir)), kinds)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return suffix_dedup.remove_repeats(docs).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        (F.octet_length(text_or_empty()) - F.length("kept"))
        .cast("long")
        .alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    return simhash.near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_dir)
    decode = bpe.make_batch_decoder(vocabulary)

    def compute_digests(contents: Iterator) -> pa.Array:
        return pa.array(
            [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
        )

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield arrays.struct_array(
                n_tokens=id_lists.value_lengths().cast(pa.int64()),
                ids_sha256=compute_digests(
                    ids.values.to_numpy().astype("<u4") for ids in id_lists
                ),
                decoded_sha256=compute_digests(
                    text.as_py().encode() for text in decode(id_lists)
                ),
            )

    # Spark chains nested UDFs of the same type in one Python worker, so the ids stay in Python.
    summary = summarize(bpe.encode(text_or_empty(), vocabulary))
    return read_documents(spark, data_dir).select("doc_id", F.inline(F.array(summary)))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts per known pattern, and all spans."""
    spans_df = secret_scan.find_secrets(read_documents(spark, data_dir))
    return _span_report(spans_df, list(secret_scan.SECRET_PATTERNS))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, and which items it matches."""
    index = decontamination.index_corpus(read_documents(spark, data_dir))
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.measure_contamination(index, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with rules trained on 3/4 of the labels."""
    docs = read_documents(spark, data_dir)
    model = quality.train_quality(
        docs, read_table(spark, data_dir, "labels").where(~held_out(4))
    )
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out(4).alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with context trees trained on 3/4 of the corpus."""
    docs = read_documents(spark, data_dir)
    model = language_id.train_language_model(docs.where(~held_out(4)))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of those with ids divisible by 50."""
    index = neighbours.build_vector_index(read_table(spark, data_dir, "embeddings"))
    return neighbours.nearest_neighbours(index, index.vectors.where("vec_id % 50 = 0"))


def _span_report(spans_df: DataFrame, base_kinds: list[str]) -> DataFrame:
    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in base_kinds
        ),
        f"sha2({format_spans_sql('filter(spans, s -> s.base)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
