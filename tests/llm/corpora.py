"""Helpers for building small synthetic corpora, collecting results and inspecting query plans."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "north": ["sk", "vei", "tor", "ung", "hjø", "rd", "ken"],
    "south": ["la", "mi", "ció", "ra", "do", "que", "ña"],
    "east": ["ко", "ва", "ни", "ст", "ро", "да", "ль"],
}


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_corpus_df(
    spark, rows, *extra_columns: str, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Load ``rows`` into three partitions, adding ``extra_columns`` to test name collisions."""
    docs = spark.createDataFrame([], schema)
    if rows:
        table = pa.Table.from_pylist([dict(zip(docs.columns, row)) for row in rows])
        docs = spark.createDataFrame(table, schema).repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in extra_columns})


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in collect_records(df)}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        operator in get_physical_plan(df)
        for operator in ("EvalPython", "InArrow", "InPandas")
    )
