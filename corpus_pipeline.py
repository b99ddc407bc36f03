"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate, redact, tokenize.

Each stage takes ``(spark, docs, sf_dir)``: the Spark session, the previous stage's output, and the
dataset directory. Every stage except the last returns its input columns, including any extra ones.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm import bpe, decontamination, language_id, pii, queries, simhash
from vigilake.llm.frames import materialize_to_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Filtering uses only the text, so a row with a null or incorrect ``lang`` or ID may be kept.
    """
    model = language_id.train_language_model(docs.where(~queries.held_out(4)))
    return language_id.filter_by_language_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the lowest ID in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the dataset's ``benchmark``."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and nulls."""
    redacted = pii.redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``ids`` and ``n_tokens`` columns. Null or empty text yields no tokens."""
    encoded = bpe.encode_documents(docs, queries.load_vocabulary())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs
