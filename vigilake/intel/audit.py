"""Integrity checks for the intelligence tables, which are not written in a single transaction."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.intel.indicators import NOT_DELETED
from vigilake.operators.joins import skew_safe_join


def check_integrity(
    events: DataFrame,
    attributes: DataFrame,
    owners: DataFrame,
    creators: DataFrame,
    feeds: DataFrame,
) -> DataFrame:
    """Return one row per dangling reference or attribute count mismatch.

    The columns are ``problem``, ``subject_id`` and ``detail``, which holds the missing ID or the
    actual number of non-deleted attributes.
    """
    counts = (
        attributes.where(NOT_DELETED)
        .groupBy(F.expr("attribute_event_id AS id"))
        .agg(F.expr("count(*) AS actual"))
    )
    count_mismatches = (
        events.join(counts, "id", "left")
        .selectExpr("id", "attribute_count", "string(coalesce(actual, 0)) AS detail")
        .where("NOT attribute_count <=> detail")
        .selectExpr("'wrong_count' AS problem", "id AS subject_id", "detail")
    )
    exploded_feed_ids = "explode(array_distinct(array_compact(feed_id)))"
    findings = [
        count_mismatches,
        _find_dangling_references("missing_owner", events, "id", "org_id", owners),
        _find_dangling_references("missing_creator", events, "id", "orgc_id", creators),
        _find_dangling_references(
            "missing_feed", events, "id", exploded_feed_ids, feeds
        ),
        _find_dangling_references(
            "missing_event", attributes, "attribute_id", "attribute_event_id", events
        ),
    ]
    return reduce(DataFrame.union, findings)


def _find_dangling_references(
    problem: str,
    child_df: DataFrame,
    id_column: str,
    foreign_key: str,
    parent_df: DataFrame,
) -> DataFrame:
    references = child_df.selectExpr(
        f"'{problem}' AS problem",
        f"{id_column} AS subject_id",
        f"{foreign_key} AS detail",
    )
    return skew_safe_join(
        references, parent_df.selectExpr("id AS detail"), ["detail"], "left_anti"
    )
