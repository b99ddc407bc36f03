"""Derive indicators from stored attributes for matching against logs and other events."""

from pyspark.sql import DataFrame

from vigilake.functions.sqltext import exprs, literals
from vigilake.functions.text import normalize_indicator, refang
from vigilake.operators.joins import skew_safe_join

NOT_DELETED = "attribute_deleted IS NOT TRUE"
ACTIVE = f"attribute_to_ids AND {NOT_DELETED}"

# Attribute types included in each published blocklist.
BLOCKLIST_TYPES = {
    "ip": ("ip", "ip-src", "ip-dst"),
    "domain": ("domain", "hostname"),
    "hash": ("md5", "sha256"),
    "url": ("url",),
}


def select_indicators(attributes: DataFrame, condition: str = ACTIVE) -> DataFrame:
    """Filter to non-blank attributes matching ``condition`` and add a normalized ``indicator``."""
    return (
        attributes.where(condition)
        .where("trim(attribute_value) != ''")
        .selectExpr("*", f"{normalize_indicator('attribute_value')} AS indicator")
    )


def distinct_indicators(attributes: DataFrame, condition: str = ACTIVE) -> DataFrame:
    """Return the distinct ``indicator`` values of the attributes matching ``condition``."""
    return select_indicators(attributes, condition).select("indicator").distinct()


def summarize_indicators(attributes: DataFrame, events: DataFrame) -> DataFrame:
    """Return the attribute count, event count and most severe threat level per indicator."""
    threat_levels = events.selectExpr("id AS attribute_event_id", "threat_level_id")
    return (
        skew_safe_join(
            select_indicators(attributes, NOT_DELETED),
            threat_levels,
            ["attribute_event_id"],
            "left",
        )
        .groupBy("indicator")
        .agg(
            *exprs(
                "count(*) AS known_attributes",
                "count(DISTINCT attribute_event_id) AS known_events",
                "min(threat_level_id) AS top_threat_level",
            )
        )
    )


def build_blocklist(attributes: DataFrame) -> DataFrame:
    """Return active indicators by ``kind``, normalized for detection tools and deduplicated.

    Composite attributes such as ``domain|ip`` are split into their two components.
    """
    components_sql = """if(contains(attribute_type, '|'),
                   zip_with(split(attribute_type, '[|]', 2), split(attribute_value, '[|]', 2),
                            (type, value) -> struct(type AS type, value AS value)),
                   array(struct(attribute_type AS type, attribute_value AS value)))"""
    kind_cases = (
        f"WHEN type IN ({literals(types)}) THEN '{kind}'"
        for kind, types in BLOCKLIST_TYPES.items()
    )
    return (
        attributes.where(ACTIVE)
        .selectExpr("attribute_id", "attribute_event_id", f"inline({components_sql})")
        .selectExpr(
            "*",
            f"CASE {' '.join(kind_cases)} END AS kind",
            f"{refang('trim(value)')} AS clean",
        )
        .where("kind IS NOT NULL AND trim(value) != ''")
        .groupBy(*exprs("kind", "if(kind = 'url', clean, lower(clean)) AS indicator"))
        .agg(
            *exprs(
                "count(DISTINCT attribute_id) AS attributes",
                "count(DISTINCT attribute_event_id) AS events",
            )
        )
    )
