"""Upsert fetched responses into the threat intelligence tables.

The most recently fetched row is kept for each id. Writes are not atomic across tables, but each
is an idempotent upsert, so an interrupted load can be recovered by rerunning it.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake import schemas
from vigilake.intel import documents
from vigilake.intel.documents import FETCH_ORDER
from vigilake.session import run_together
from vigilake.storage.loads import save_or_merge
from vigilake.storage.scratch import materialize, scratch_scope
from vigilake.storage.table import Table

FEEDS = "intel/feeds"
EVENTS = "intel/events"
OWNERS = "intel/orgs"
CREATORS = "intel/orgcs"
ATTRIBUTES = "intel/attributes"
REJECTED_RESPONSES = "intel/rejected_responses"
REJECTED_ELEMENTS = "intel/rejected_elements"


class _EventTableSpec(NamedTuple):
    flatten: Callable[[DataFrame], DataFrame]
    members: Sequence[str]


_EVENT_TABLE_SPECS = {
    EVENTS: _EventTableSpec(documents.event_headers, documents.HEADER_FIELDS),
    OWNERS: _EventTableSpec(documents.event_orgs, ["id", "Org"]),
    CREATORS: _EventTableSpec(documents.event_creator_orgs, ["id", "Orgc"]),
    ATTRIBUTES: _EventTableSpec(documents.event_attributes, ["id", "Attribute"]),
}
EVENT_TABLES = tuple(_EVENT_TABLE_SPECS)


@scratch_scope()
def ingest_feeds(responses: DataFrame, root: str) -> dict[str, str]:
    """Upsert fetched feed lists into the feed table and return the write outcome."""
    parsed = _materialize_parsed(documents.parse_feed_lists(responses))
    return _load(parsed, "feed", {FEEDS: documents.feed_catalog(parsed)}, root)


@scratch_scope()
def ingest_events(
    responses: DataFrame, root: str, tables: Sequence[str] = EVENT_TABLES
) -> dict[str, str]:
    """Upsert fetched events into ``tables`` (default: events, owners, creators and attributes).

    Returns the write outcome for each table. Feeds referenced by an event are not stored.
    """
    specs = {name: _EVENT_TABLE_SPECS[name] for name in tables}
    required_fields = sorted(set().union(*(spec.members for spec in specs.values())))
    parsed = _materialize_parsed(
        documents.parse_events(
            responses, schemas.select_fields(schemas.EVENT_SCHEMA, required_fields)
        )
    )
    return _load(
        parsed,
        "event",
        {name: spec.flatten(parsed) for name, spec in specs.items()},
        root,
    )


def quarantine_responses(parsed: DataFrame, root: str) -> None:
    """Quarantine invalid responses along with their ``source``, ``status`` and body."""
    rejected = parsed.where("status != 'ok'").selectExpr(
        "source", "response_id", "fetched_at", "status", "body"
    )
    Table(parsed.sparkSession, root, REJECTED_RESPONSES).upsert(
        rejected, ["source", "response_id"]
    )


def _quarantine_elements(rows: DataFrame, source: str, root: str) -> None:
    fields_sql = ", ".join(
        column for column in rows.columns if column not in FETCH_ORDER
    )
    rejected = rows.selectExpr(
        f"'{source}' AS source",
        *FETCH_ORDER,
        f"to_json(struct({fields_sql})) AS element",
    )
    table = Table(rows.sparkSession, root, REJECTED_ELEMENTS)
    table.upsert(rejected, ["source", "response_id", "position"])


def _materialize_parsed(parsed: DataFrame) -> DataFrame:
    """Materialize the parsed documents so each table load reads only the columns it needs."""
    return materialize(
        parsed.withColumn("body", F.expr("if(status = 'ok', NULL, body)"))
    )


def _load(
    parsed: DataFrame, source: str, rows_by_table: Mapping[str, DataFrame], root: str
) -> dict[str, str]:
    spark = parsed.sparkSession
    with_source = parsed.withColumn("source", F.lit(source))
    jobs = {REJECTED_RESPONSES: partial(quarantine_responses, with_source, root)}
    for name, rows in rows_by_table.items():
        merge_key = rows.columns[len(FETCH_ORDER)]
        valid_rows = rows.where(f"{merge_key} IS NOT NULL")
        table = Table(spark, root, name)
        jobs[name] = partial(
            save_or_merge,
            valid_rows,
            table,
            [merge_key],
            FETCH_ORDER,
            dedupe_first_load=True,
        )
        if name in (FEEDS, ATTRIBUTES):
            null_key_rows = rows.where(f"{merge_key} IS NULL")
            jobs[REJECTED_ELEMENTS] = partial(
                _quarantine_elements, null_key_rows, source, root
            )
    outcomes = run_together(spark, jobs)
    return {name: outcomes[name] for name in rows_by_table}
