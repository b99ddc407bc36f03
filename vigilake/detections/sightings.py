"""Match the logs against known indicators.

Indicators are deduplicated before being joined to the logs, so an address that is frequent on both
sides does not cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.addresses import (
    ipv4_to_long,
    long_to_ipv4,
    is_ipv4_cidr,
    apply_netmask,
)
from vigilake.functions.sqltext import exprs
from vigilake.functions.text import strip_trailing_dot
from vigilake.intel.documents import FETCH_ORDER
from vigilake.intel.indicators import ACTIVE, distinct_indicators, select_indicators
from vigilake.intel.versions import extract_attribute_states
from vigilake.logs.activity import (
    explode_distinct_values,
    explode_observables,
    select_activity,
)
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.keyed import dedupe_by_key
from vigilake.operators.membership import screen
from vigilake.operators.ordered import as_of_join
from vigilake.records.decode import ARRIVAL_ORDER, INDICATOR, records_of_type
from vigilake.storage.scratch import materialize

_FIRST_LAST_SEEN_AGGS = (
    "min(eventtime_utc) AS first_seen",
    "max(eventtime_utc) AS last_seen",
)


def find_sightings(logs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return active indicators found in the logs, with line and host counts and first/last seen."""
    indicators = materialize(
        select_indicators(attributes)
        .groupBy("indicator")
        .agg(F.expr("count(DISTINCT attribute_event_id) AS events"))
    )
    return (
        skew_safe_join(
            explode_observables(logs, "indicator"), indicators, ["indicator"]
        )
        .groupBy("indicator", "events")
        .agg(
            *exprs(
                "count(*) AS lines",
                "count(DISTINCT computer) AS computers",
                *_FIRST_LAST_SEEN_AGGS,
            )
        )
        .selectExpr("* EXCEPT (events)", "events")
    )


def find_newly_active_indicators(
    responses: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return indicators that are active in the fetched events but not in the stored attributes."""
    latest = dedupe_by_key(
        extract_attribute_states(responses), ["attribute_id"], FETCH_ORDER
    )
    existing = distinct_indicators(attributes)
    return skew_safe_join(
        distinct_indicators(latest), existing, ["indicator"], "left_anti"
    )


def find_hits_by_host(logs: DataFrame, indicators: DataFrame) -> DataFrame:
    """Aggregate log matches by host for each of the given distinct ``indicator`` values."""
    hits = skew_safe_join(
        explode_observables(logs, "indicator"), indicators, ["indicator"], "left_semi"
    )
    return hits.groupBy("indicator", "computer").agg(
        *exprs("count(*) AS lines", *_FIRST_LAST_SEEN_AGGS)
    )


def apply_bloom_filter(logs: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the observables that pass a stored indicator Bloom filter, with their line counts."""
    candidates = screen(
        explode_observables(logs, "observable"), "observable", bloom_filter
    )
    return candidates.groupBy("observable").agg(F.expr("count(*) AS lines"))


def match_cidr_blocks(logs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Match logged IP addresses against CIDR indicators and return the longest prefix match.

    Each address is masked to every prefix length in use (at most 33), which turns the containment
    check into an equi-join.
    """
    base_address = ipv4_to_long("substring_index(indicator, '/', 1)")
    prefix_length = "try_cast(substring_index(indicator, '/', -1) AS int)"
    network = apply_netmask("number", "bits")
    blocks = (
        select_indicators(attributes)
        .where(is_ipv4_cidr("indicator"))
        .selectExpr(f"{base_address} AS number", f"{prefix_length} AS bits")
        .selectExpr(f"{network} AS network", "bits")
        .distinct()
    )
    return (
        explode_distinct_values(logs, ["src", "dst"], "address")
        .groupBy("address")
        .agg(*exprs("count(*) AS lines", f"{ipv4_to_long('address')} AS number"))
        .withColumn("lengths", blocks.agg(F.collect_set("bits")).scalar())
        .selectExpr("address", "lines", "number", "explode(lengths) AS bits")
        .selectExpr("*", f"{network} AS network")
        .transform(skew_safe_join, blocks, ["network", "bits"])
        .groupBy("address", "lines", "number")
        .agg(*exprs("max(bits) AS bits", "count(*) AS blocks"))
        .selectExpr(
            "address",
            f"{long_to_ipv4(network)} || '/' || bits AS block",
            "blocks",
            "lines",
        )
    )


def match_domains(logs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Find DNS queries for indicator domains or their subdomains, with the longest suffix match.

    Each query name is exploded into its domain suffixes, which turns the match into an equi-join.
    """
    domains = (
        select_indicators(
            attributes, f"{ACTIVE} AND attribute_type IN ('domain', 'hostname')"
        )
        .selectExpr(f"{strip_trailing_dot('indicator')} AS domain")
        .where("domain != ''")
        .distinct()
    )
    query_stats = (
        select_activity(logs, ["dns_query"], ["query_name"])
        .groupBy(F.expr(f"{strip_trailing_dot('lower(query_name)')} AS query_name"))
        .agg(
            *exprs(
                "count(*) AS lookups",
                "count(DISTINCT computer) AS computers",
                "min(eventtime_utc) AS first_lookup",
            )
        )
    )
    suffix = "substring_index(query_name, '.', -labels)"
    return (
        query_stats.selectExpr(
            "*", "explode(sequence(1, size(split(query_name, '[.]')))) AS labels"
        )
        .selectExpr("*", f"{suffix} AS domain")
        .transform(skew_safe_join, domains, ["domain"], "left_semi")
        .groupBy(*query_stats.columns)
        .agg(F.expr("max(labels) AS labels"))
        .selectExpr(
            "query_name", f"{suffix} AS listed_domain", *query_stats.columns[1:]
        )
    )


def enrich_connections_with_reports(logs: DataFrame, messages: DataFrame) -> DataFrame:
    """As-of join allowed connections to the latest stream report for their destination."""
    state_columns = [
        "TimeGenerated",
        "ExternalIndicatorId",
        "Active",
        "ConfidenceScore",
    ]
    reports = records_of_type(
        messages, INDICATOR, ["NetworkSourceIP", *state_columns]
    ).selectExpr(
        "trim(NetworkSourceIP) AS dst",
        "TimeGenerated AS reported_at",
        "ExternalIndicatorId AS indicator_id",
        "Active AS active",
        "ConfidenceScore AS confidence",
        *ARRIVAL_ORDER,
    )
    valid_reports = reports.where("dst IS NOT NULL AND reported_at IS NOT NULL")
    states = dedupe_by_key(valid_reports, ["dst", "reported_at"], ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )
    connections = select_activity(logs, ["conn_allow"]).selectExpr(
        "record_id", "eventtime_utc", "computer", "dst"
    )
    return as_of_join(
        connections, materialize(states), ["dst"], "eventtime_utc", "reported_at"
    )
