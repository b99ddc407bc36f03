"""Correlate threat events and feeds by their shared indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.intel.indicators import NOT_DELETED, select_indicators
from vigilake.operators.graph import connected_components, find_roots
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.set_pairs import overlapping_pairs, similar_pairs


def _event_values(attributes: DataFrame, condition: str) -> DataFrame:
    indicators = select_indicators(
        attributes, f"attribute_event_id IS NOT NULL AND {condition}"
    )
    return indicators.selectExpr("attribute_event_id AS item", "indicator AS value")


def _correlating_values(events: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return distinct values per stored event where both event and attribute allow correlation."""
    condition = f"{NOT_DELETED} AND attribute_disable_correlation IS NOT TRUE"
    values = _event_values(attributes, condition)
    enabled_events = events.where("disable_correlation IS NOT TRUE").selectExpr(
        "id AS item"
    )
    return skew_safe_join(values, enabled_events, ["item"], "left_semi").distinct()


def find_correlated_events(events: DataFrame, attributes: DataFrame) -> DataFrame:
    """Find event pairs that share at least two values and flag those with the same creator."""
    pairs = overlapping_pairs(_correlating_values(events, attributes))
    for side in "ab":
        creators = events.selectExpr(f"id AS item_{side}", f"orgc_id AS creator_{side}")
        pairs = skew_safe_join(pairs, creators, [f"item_{side}"])
    return pairs.selectExpr(
        "item_a AS event_a",
        "item_b AS event_b",
        "shared_values",
        "(creator_a = creator_b) IS TRUE AS same_creator",
    )


def find_similar_events(attributes: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Find all event pairs whose value sets have a similarity of at least ``threshold``."""
    pairs = similar_pairs(_event_values(attributes, NOT_DELETED).distinct(), threshold)
    return pairs.withColumnsRenamed({"item_a": "event_a", "item_b": "event_b"})


def cluster_campaigns(events: DataFrame, attributes: DataFrame) -> DataFrame:
    """Assign each event to a campaign: a connected component of events linked by shared values.

    Events that share a value are linked only to the one with the lowest ID, so a frequent value
    adds one edge per event rather than one per pair.
    """
    values = _correlating_values(events, attributes)
    min_event_ids = values.groupBy("value").agg(F.expr("min(item) AS b"))
    edges = skew_safe_join(values, min_event_ids, ["value"]).selectExpr(
        "item AS a", "b"
    )
    labels = connected_components(edges).withColumnRenamed("node", "id")
    sizes = labels.groupBy("component").agg(F.expr("count(*) AS size"))
    return events.join(
        skew_safe_join(labels, sizes, ["component"]), "id", "left"
    ).selectExpr(
        "id",
        "coalesce(component, id) AS campaign_id",
        "coalesce(size, 1) AS campaign_events",
    )


def find_extension_roots(events: DataFrame) -> DataFrame:
    """Find the root of each event's ``extends_uuid`` chain, at any depth.

    ``status`` is ``rooted``, ``broken`` (the chain ends at a missing event) or ``loop`` (a cycle).
    """
    events_by_uuid = events.where("uuid != ''").groupBy(F.expr("uuid AS extends_uuid"))
    parents = events_by_uuid.agg(F.expr("min(id) AS parent"))
    edges = skew_safe_join(events, parents, ["extends_uuid"], "left")
    root_statuses = edges.where("parent IS NULL").selectExpr(
        "id AS root", "if(extends_uuid != '', 'broken', 'rooted') AS status"
    )
    event_roots = find_roots(
        edges.selectExpr("id AS node", "parent")
    ).withColumnRenamed("node", "id")
    return events.join(
        skew_safe_join(event_roots, root_statuses, ["root"]), "id", "left"
    ).selectExpr(
        "id",
        "root AS root_id",
        "int(depth) AS depth",
        "coalesce(status, 'loop') AS status",
    )


def compute_feed_coverage(
    events: DataFrame, attributes: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Compute the fraction of each feed's values covered by each other feed that overlaps it.

    Feed cardinality is low regardless of the number of values, so values are first counted by feed
    set, and pairs are generated once per distinct set.
    """
    event_feeds = events.where("size(feed_id) > 0").selectExpr("id AS item", "feed_id")
    feed_sets = (
        skew_safe_join(_event_values(attributes, NOT_DELETED), event_feeds, ["item"])
        .selectExpr("value", "explode(feed_id) AS feed")
        .groupBy("value")
        .agg(F.expr("sort_array(collect_set(feed)) AS feed_set"))
        .groupBy("feed_set")
        .agg(F.expr("count(*) AS value_count"))
    )
    # A feed's largest overlap is with itself, which equals its total value count.
    feed_size = "max(shared_values) OVER (PARTITION BY feed_id) AS feed_values"
    return (
        feed_sets.selectExpr("*", "explode(feed_set) AS feed_id")
        .selectExpr("*", "explode(feed_set) AS other_feed_id")
        .groupBy("feed_id", "other_feed_id")
        .agg(F.expr("sum(value_count) AS shared_values"))
        .selectExpr("*", feed_size)
        .where("feed_id != other_feed_id")
        .join(feeds.selectExpr("id AS feed_id", "name AS feed_name"), "feed_id", "left")
        .selectExpr(
            "feed_id",
            "other_feed_id",
            "feed_name",
            "feed_values",
            "shared_values",
            "shared_values / feed_values AS covered_share",
        )
    )
