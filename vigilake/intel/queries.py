"""Queries that ingest and analyze a dataset's threat intelligence.

The input dataset is read-only. Queries that produce a table write it under ``root`` (a scratch
directory by default), then read it back and return it.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vigilake import schemas
from vigilake.intel import correlation, documents, ingest, versions
from vigilake.intel.audit import check_integrity
from vigilake.intel.indicators import build_blocklist
from vigilake.intel.sharing import serialize_events
from vigilake.operators.documents import compute_once
from vigilake.sources.dataset import load, load_documents, get_or_seed_table
from vigilake.storage import files
from vigilake.storage.catalog import store_result
from vigilake.storage.scratch import materialize, resolve_output_root


def _ingest_events(
    spark: SparkSession, data_dir: str, root: str | None, names: Sequence[str]
) -> list[DataFrame]:
    root = resolve_output_root(spark, root)
    tables = [get_or_seed_table(spark, data_dir, root, name) for name in names]
    ingest.ingest_events(
        load_documents(spark, data_dir, "event_responses"), root, names
    )
    return [table.read() for table in tables]


def _load_fetched_events(
    spark: SparkSession, data_dir: str, members: Sequence[str]
) -> DataFrame:
    responses = load_documents(spark, data_dir, "event_responses")
    return documents.parse_events(
        responses, schemas.select_fields(schemas.EVENT_SCHEMA, members)
    )


def _load_events_and_attributes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "intel_events"), load(
        spark, data_dir, "intel_attributes"
    )


def ingest_feed_lists(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the fetched feed lists into the feed table."""
    root = resolve_output_root(spark, root)
    feed_table = get_or_seed_table(spark, data_dir, root, ingest.FEEDS)
    ingest.ingest_feeds(load_documents(spark, data_dir, "feed_responses"), root)
    return feed_table.read()


def ingest_threat_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert fetched events into the event, owner, creator and attribute tables; return events."""
    events, *_ = _ingest_events(spark, data_dir, root, ingest.EVENT_TABLES)
    return events


def ingest_threat_attributes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the attributes of the fetched events into the attribute table."""
    (attributes,) = _ingest_events(spark, data_dir, root, [ingest.ATTRIBUTES])
    return attributes


def ingest_threat_orgs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert event owner and creator organizations into their tables and return the union."""
    owners, creators = _ingest_events(
        spark, data_dir, root, [ingest.OWNERS, ingest.CREATORS]
    )
    return owners.selectExpr("'owner' AS org_role", "*").union(
        creators.selectExpr("'creator' AS org_role", "*")
    )


def validate_intel_responses(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each response's validation status and quarantine invalid ones with the reason."""
    feed_lists = documents.parse_feed_lists(
        load_documents(spark, data_dir, "feed_responses")
    )
    responses = load_documents(spark, data_dir, "event_responses")
    events = documents.parse_events(responses, documents.build_attribute_projection())
    summary = materialize(documents.summarize_responses(feed_lists, events))
    ingest.quarantine_responses(summary, resolve_output_root(spark, root))
    return summary.drop("fetched_at", "body")


def feed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every feed list snapshot to show when feeds are added, updated and removed."""
    responses = load_documents(spark, data_dir, "feed_responses")
    return documents.feed_catalog(documents.parse_feed_lists(responses))


def event_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the headers of all fetched events, including superseded versions."""
    return documents.event_headers(
        _load_fetched_events(spark, data_dir, documents.HEADER_FIELDS)
    )


def event_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all fetched attributes, including duplicates and those without an id."""
    return documents.event_attributes(
        _load_fetched_events(spark, data_dir, ["id", "Attribute"])
    )


def event_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feeds referenced by each fetched event."""
    return documents.event_feeds(
        _load_fetched_events(spark, data_dir, ["id", "Feed"])
    ).selectExpr(
        "response_id",
        "position AS feed_position",
        "event_id",
        *schemas.EVENT_FEED_SCHEMA.names,
    )


def event_object_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the attributes nested in event objects, which the attribute table omits."""
    return versions.get_latest_object_attributes(
        load_documents(spark, data_dir, "event_responses")
    )


def attribute_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each attribute's full version history; the upserted table keeps only the latest."""
    history = versions.build_attribute_history(
        load_documents(spark, data_dir, "event_responses")
    )
    return store_result(history, root, "intel/attribute_history")


def export_blocklist(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the normalized IP, domain, URL and hash blocklists, partitioned by ``kind``."""
    blocklist = build_blocklist(load(spark, data_dir, "intel_attributes"))
    return store_result(blocklist, root, "intel/blocklist", partition_by=["kind"])


def correlated_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of events that share at least two indicator values."""
    return correlation.find_correlated_events(
        *_load_events_and_attributes(spark, data_dir)
    )


def similar_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of near-duplicate events by indicator set similarity."""
    return correlation.find_similar_events(load(spark, data_dir, "intel_attributes"))


def campaign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into campaigns, the connected components over shared indicators."""
    return correlation.cluster_campaigns(*_load_events_and_attributes(spark, data_dir))


def event_extension_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event's extension chain to its root event."""
    return correlation.find_extension_roots(load(spark, data_dir, "intel_events"))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure indicator overlap between feeds to identify redundant ones."""
    feeds = load(spark, data_dir, "intel_feeds")
    return correlation.compute_feed_coverage(
        *_load_events_and_attributes(spark, data_dir), feeds
    )


def intel_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the intelligence tables for dangling foreign keys and count mismatches."""
    return check_integrity(
        *_load_events_and_attributes(spark, data_dir),
        owners=load(spark, data_dir, "intel_orgs"),
        creators=load(spark, data_dir, "intel_orgcs"),
        feeds=load(spark, data_dir, "intel_feeds"),
    )


def export_threat_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export all stored events as nested documents in JSON Lines format and read them back."""
    table_names = ("events", "attributes", "orgs", "orgcs", "feeds")
    serialized = serialize_events(
        *(load(spark, data_dir, f"intel_{name}") for name in table_names)
    )
    path = (
        f"{resolve_output_root(spark, root)}/_exports/threat_events/{uuid.uuid4().hex}"
    )
    serialized.write.text(path)
    parse_ids_sql = "from_json(value, 'Event struct<id: string, Attribute: array<struct<id: string>>>')"
    return compute_once(
        spark.read.text(files.verbatim(path)), "outline", parse_ids_sql
    ).selectExpr(
        "outline.Event.id AS event_id",
        "bigint(size(outline.Event.Attribute)) AS attributes",
        "value AS body",
    )
