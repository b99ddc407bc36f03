"""Batch queries over a dataset's delivered messages."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.records import health, incidents
from vigilake.records.decode import decode_records
from vigilake.sources.dataset import load, load_documents


def flattened_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the delivered messages into one row per record, including all envelope columns."""
    return decode_records(load_documents(spark, data_dir, "hub_messages"))


def distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct record types and their target tables."""
    messages = load_documents(spark, data_dir, "hub_messages")
    return health.distinct_types(decode_records(messages, ["Type"]))


def record_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the record types and their target tables, identifying types that share a table."""
    return health.type_catalog(load_documents(spark, data_dir, "hub_messages"))


def undeclared_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields present in records but missing from the record schema."""
    return health.undeclared_fields(load_documents(spark, data_dir, "hub_messages"))


def message_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing messages from gaps in each partition's sequence numbers."""
    return health.sequence_gaps(load(spark, data_dir, "hub_messages"))


def incident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the incident records and flatten their owner and alert details."""
    return incidents.flatten_incidents(load_documents(spark, data_dir, "hub_messages"))


def incident_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each analyst's weekly incident activity per tenant, with the most frequent tactic."""
    return incidents.weekly_workload(load_documents(spark, data_dir, "hub_messages"))
