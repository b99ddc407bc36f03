"""Save and load trained models as tables under a root directory."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.storage.catalog import read_table, store_result


def save_model(model: DataFrame, root: str | None, name: str) -> DataFrame:
    """Write a model to the table ``models/<name>`` and return the stored table."""
    return store_result(model, root, f"models/{name}")


def load_model(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load the latest model saved under ``name``."""
    return read_table(spark, root, f"models/{name}")
