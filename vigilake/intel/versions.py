"""Track event and attribute versions across successive fetches."""

from pyspark.sql import DataFrame

from vigilake import schemas
from vigilake.functions.sqltext import exprs
from vigilake.intel.documents import (
    build_attribute_projection,
    event_attributes,
    parse_events,
)
from vigilake.operators.keyed import dedupe_by_key
from vigilake.operators.ordered import (
    RANGE_BUCKET,
    running_aggregate,
    with_lag_and_lead,
    with_range_bucket,
)
from vigilake.storage.scratch import materialize

_FETCH_COLUMNS = ["fetched_at", "response_id"]


def extract_attribute_states(responses: DataFrame) -> DataFrame:
    """Extract the value, ``to_ids`` and ``deleted`` of each fetched attribute that has an id."""
    events = parse_events(
        responses, build_attribute_projection("value", "to_ids", "deleted")
    )
    return event_attributes(events).where("attribute_id IS NOT NULL")


def build_attribute_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row and validity interval per attribute version.

    A new version starts whenever the value or the ``to_ids`` or ``deleted`` flag differs from the
    previous fetch. The current version's ``valid_to`` is null.
    """
    observations = dedupe_by_key(
        extract_attribute_states(responses),
        ["attribute_id", "response_id"],
        ["position"],
    ).selectExpr(
        "attribute_id",
        *_FETCH_COLUMNS,
        "struct(attribute_value, attribute_to_ids, attribute_deleted) AS state",
    )
    observations = with_range_bucket(observations, ["attribute_id"], _FETCH_COLUMNS)
    with_change_flags = materialize(
        with_lag_and_lead(
            observations,
            ["attribute_id"],
            _FETCH_COLUMNS,
            RANGE_BUCKET,
            "struct(state, fetched_at)",
        ).selectExpr(
            *observations.columns,
            "int(NOT state <=> previous.state) AS changes",
            "if(state <=> following.state, NULL, following.fetched_at) AS ends_at",
        )
    )
    return (
        running_aggregate(
            with_change_flags,
            ["attribute_id"],
            _FETCH_COLUMNS,
            RANGE_BUCKET,
            {"changes": "sum"},
        )
        .groupBy(*exprs("attribute_id", "int(changes) AS version_no", "state"))
        .agg(
            *exprs(
                "min(fetched_at) AS valid_from",
                "max(ends_at) AS valid_to",
                "count(*) AS observations",
            )
        )
        .selectExpr(
            "attribute_id",
            "version_no",
            "state.*",
            "valid_from",
            "valid_to",
            "observations",
        )
    )


def get_latest_object_attributes(responses: DataFrame) -> DataFrame:
    """Return the attributes nested in the objects of each event's latest fetch."""
    fetched_events = (
        parse_events(
            responses, schemas.select_fields(schemas.EVENT_SCHEMA, ["id", "Object"])
        )
        .where("status = 'ok'")
        .selectExpr("event.id AS event_id", "event.Object AS objects", *_FETCH_COLUMNS)
    )
    fields = ("id", "type", "object_relation", "value", "to_ids", "deleted")
    return (
        dedupe_by_key(fetched_events, ["event_id"], _FETCH_COLUMNS)
        .selectExpr("event_id", "posexplode(objects) AS (object_position, object)")
        .selectExpr(
            "*", "posexplode(object.Attribute) AS (attribute_position, attribute)"
        )
        .selectExpr(
            "event_id",
            "object_position",
            "attribute_position",
            "object.id AS object_id",
            "object.name AS object_name",
            *(f"attribute.{field} AS attribute_{field}" for field in fields),
        )
    )
