"""Read a dataset: a folder containing raw inputs and stored tables as ``<name>.parquet``.

A table root maintained by the load jobs can also be used as a dataset, so batch analyses of the
stored tables also run against live tables.
"""

from pyspark.sql import DataFrame, SparkSession

from vigilake import schemas
from vigilake.operators.keyed import conform_to_schema
from vigilake.operators.layout import repartition_small_input
from vigilake.storage import files
from vigilake.storage.table import Table

DATASET_TABLES = {
    "syslog_stored": schemas.LOG_LINE,
    "syslog_exports": schemas.EXPORT_LINE,
    "export_files": schemas.EXPORT_FILE,
    "connector_files": schemas.EXPORT_FILE,
    "feed_responses": schemas.RESPONSE,
    "event_responses": schemas.RESPONSE,
    "intel_events": schemas.STORED_EVENT_SCHEMA,
    "intel_attributes": schemas.STORED_ATTRIBUTE_SCHEMA,
    "intel_feeds": schemas.FEED_SCHEMA,
    "intel_orgs": schemas.STORED_ORGANISATION_SCHEMA,
    "intel_orgcs": schemas.STORED_ORGANISATION_SCHEMA,
    "hub_messages": schemas.ENVELOPE_SCHEMA,
}

# Maps a dataset's stored tables to their names under a table root.
LIVE_TABLE_NAMES = {
    "syslog_stored": "syslog",
    "intel_events": "intel/events",
    "intel_attributes": "intel/attributes",
    "intel_feeds": "intel/feeds",
    "intel_orgs": "intel/orgs",
    "intel_orgcs": "intel/orgcs",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the dataset's tables with its declared schema."""
    path = dataset_path(data_dir, name)
    schema = DATASET_TABLES[name]
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(files.verbatim(path))
    return conform_to_schema(
        Table(spark, data_dir, LIVE_TABLE_NAMES.get(name, name)).read(), schema
    )


def load_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of a few large, expensive-to-parse rows, partitioned across all cores."""
    return repartition_small_input(
        load(spark, data_dir, name), files.size(spark, dataset_path(data_dir, name))
    )


def get_or_seed_table(
    spark: SparkSession, data_dir: str, root: str, name: str, copy: bool = False
) -> Table:
    """Return the table ``name`` under ``root``, seeding it from the dataset if it is missing."""
    (source_name,) = (
        dataset_name
        for dataset_name, live_name in LIVE_TABLE_NAMES.items()
        if live_name == name
    )
    table = Table(spark, root, name)
    return table.start_from(
        dataset_path(data_dir, source_name), DATASET_TABLES[source_name], copy
    )
