"""Parse fetched feed lists and threat events in bulk, and flatten them.

Responses have the columns ``response_id``, ``fetched_at`` and ``body``. Parsing adds a ``status``:
``ok``, ``no_body``, ``malformed`` or ``wrong_shape``. The flattening functions take parsed
responses, skip those that are not ``ok``, and return the ``FETCH_ORDER`` columns first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from vigilake import schemas
from vigilake.operators.documents import parse_documents

FETCH_ORDER = ["fetched_at", "response_id", "position"]

HEADER_FIELDS = [
    n
    for n in schemas.EVENT_SCHEMA.names
    if n not in ("Org", "Orgc", "Attribute", "Object")
]

# Maps stored event columns to their source document fields where the names differ.
_EVENT_SOURCE_FIELDS = {
    "feed_id": "Feed.id",
    "event_date": "date",
    "event_timestamp": "timestamp",
}


def parse_feed_lists(responses: DataFrame) -> DataFrame:
    """Parse feed list responses, adding ``status`` and the ``feeds`` array."""
    return parse_documents(responses, "body", schemas.FEED_LIST_SCHEMA).selectExpr(
        *responses.columns,
        _status_expr("document IS NOT NULL"),
        "document.Feed AS feeds",
    )


def parse_events(
    responses: DataFrame, event_schema: StructType = schemas.EVENT_SCHEMA
) -> DataFrame:
    """Add ``status`` and the ``event`` struct, parsing only the fields in ``event_schema``."""
    return parse_documents(
        responses, "body", schemas.struct(Event=event_schema)
    ).selectExpr(
        *responses.columns,
        _status_expr("document.Event.id IS NOT NULL"),
        "document.Event AS event",
    )


def build_attribute_projection(*field_names: str) -> StructType:
    """Build an event schema pruned to event and attribute IDs and the given attribute fields."""
    attribute_schema = schemas.select_fields(
        schemas.ATTRIBUTE_SCHEMA, ["id", *field_names]
    )
    return schemas.struct(id=schemas.TEXT, Attribute=ArrayType(attribute_schema))


def feed_catalog(feed_lists: DataFrame) -> DataFrame:
    """Return one row per feed list entry."""
    return _explode_elements(feed_lists, "feeds").selectExpr(*FETCH_ORDER, "element.*")


def event_headers(events: DataFrame) -> DataFrame:
    """Return one row per event with the columns of the stored event table."""
    names = schemas.STORED_EVENT_SCHEMA.names
    return _select_per_response(
        events, *(f"event.{_EVENT_SOURCE_FIELDS.get(n, n)} AS {n}" for n in names)
    )


def event_orgs(events: DataFrame) -> DataFrame:
    """Return the organisation that owns each event."""
    return _extract_organisation(events, "event.Org")


def event_creator_orgs(events: DataFrame) -> DataFrame:
    """Return the organisation that created each event."""
    return _extract_organisation(events, "event.Orgc")


def event_attributes(events: DataFrame) -> DataFrame:
    """Return one row per attribute, including deleted ones, with fields prefixed ``attribute_``."""
    attributes = _explode_elements(events, "event.Attribute")
    names = attributes.schema["element"].dataType.names
    return attributes.selectExpr(
        *FETCH_ORDER, *(f"element.{n} AS attribute_{n}" for n in names)
    )


def event_feeds(events: DataFrame) -> DataFrame:
    """Return one row per feed referenced by an event."""
    feeds = _explode_elements(events, "event.Feed")
    return feeds.selectExpr(*FETCH_ORDER, "event.id AS event_id", "element.*")


def summarize_responses(feed_lists: DataFrame, events: DataFrame) -> DataFrame:
    """Return each response's ``source``, status, element count and count of missing IDs."""

    def summarize(parsed: DataFrame, source: str, ids_expr: str) -> DataFrame:
        element_ids = f"if(status = 'ok', coalesce({ids_expr}, array()), NULL)"
        return parsed.selectExpr(
            f"'{source}' AS source",
            "response_id",
            "fetched_at",
            "status",
            "if(status = 'ok', NULL, body) AS body",
            f"bigint(array_size({element_ids})) AS elements",
            f"bigint(array_size(filter({element_ids}, id -> id IS NULL))) AS elements_without_id",
        )

    return summarize(feed_lists, "feed", "feeds.id").union(
        summarize(events, "event", "event.Attribute.id")
    )


def _status_expr(matches_schema: str) -> str:
    return (
        f"coalesce(syntax_fault, if({matches_schema}, 'ok', 'wrong_shape')) AS status"
    )


def _explode_elements(parsed: DataFrame, array_column: str) -> DataFrame:
    valid_responses = parsed.where("status = 'ok'")
    return valid_responses.selectExpr(
        "*", f"posexplode({array_column}) AS (position, element)"
    )


def _select_per_response(parsed: DataFrame, *columns: str) -> DataFrame:
    valid_responses = parsed.where("status = 'ok'")
    return valid_responses.selectExpr(
        "fetched_at", "response_id", "0 AS position", *columns
    )


def _extract_organisation(events: DataFrame, org: str) -> DataFrame:
    columns = (f"{org}.id", f"{org}.name", f"{org}.uuid", f"{org}.local AS is_local")
    return _select_per_response(events, *columns).where("id IS NOT NULL")
