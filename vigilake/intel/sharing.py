"""Serialize stored threat events to the nested JSON format used for ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.operators.joins import skew_safe_join
from vigilake.schemas import ATTRIBUTE_SCHEMA, STORED_EVENT_SCHEMA

# Maps stored event columns to their JSON field names where the two differ.
_JSON_FIELD_NAMES = {"event_date": "date", "event_timestamp": "timestamp"}


def serialize_events(
    events: DataFrame,
    attributes: DataFrame,
    orgs: DataFrame,
    orgcs: DataFrame,
    feeds: DataFrame,
) -> DataFrame:
    """Return a single-line JSON ``body`` per event, with its organizations, feeds and attributes.

    Unmatched organizations are omitted, and unmatched feeds contain only their id. Attributes are
    sorted lexicographically by id and include soft-deleted ones.
    """
    enriched = events
    for join_key, field_name, org_table in (
        ("org_id", "Org", orgs),
        ("orgc_id", "Orgc", orgcs),
    ):
        org_sql = f"struct(id, name, uuid, is_local AS local) AS {field_name}"
        enriched = skew_safe_join(
            enriched,
            org_table.selectExpr(f"id AS {join_key}", org_sql),
            [join_key],
            "left",
        )

    feed_refs = events.selectExpr("id AS event", "posexplode(feed_id) AS (place, id)")
    feed_items = skew_safe_join(feed_refs, feeds, ["id"], "left").selectExpr(
        "event", "place", "struct(id, name, url, provider, source_format) AS item"
    )
    fields_sql = ", ".join(
        f"attribute_{name} AS {name}" for name in ATTRIBUTE_SCHEMA.names
    )
    attribute_items = attributes.selectExpr(
        "attribute_event_id AS event",
        "attribute_id AS place",
        f"struct({fields_sql}) AS item",
    )
    attribute_items = skew_safe_join(
        attribute_items, events.selectExpr("id AS event"), ["event"], "left_semi"
    )
    for name, items in (("feeds", feed_items), ("attributes", attribute_items)):
        sorted_items = F.expr(
            f"array_sort(collect_list(struct(place, item))).item AS {name}"
        )
        enriched = enriched.join(
            items.groupBy(F.expr("event AS id")).agg(sorted_items), "id", "left"
        )

    scalar_fields = (
        f"{name} AS {_JSON_FIELD_NAMES.get(name, name)}"
        for name in STORED_EVENT_SCHEMA.names
        if name != "feed_id"
    )
    event_sql = f"""struct({", ".join(scalar_fields)}, Org, Orgc,
                       if(feed_id IS NULL, NULL, coalesce(feeds, array())) AS Feed,
                       coalesce(attributes, array()) AS Attribute)"""
    return enriched.selectExpr(f"to_json(struct({event_sql} AS Event)) AS body")
