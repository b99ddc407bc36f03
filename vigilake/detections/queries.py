"""Run detections on a dataset's stored logs with their default thresholds."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.detections import hosts, logins, network, sightings
from vigilake.intel.indicators import select_indicators
from vigilake.operators.membership import build_bloom_filter
from vigilake.sources.dataset import load, load_documents
from vigilake.storage.catalog import store_result


def _load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "syslog_stored")


def _load_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "intel_attributes")


def login_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely brute-force logins: five or more prior failures from a source in ten minutes."""
    return logins.find_logins_after_failures(_load_logs(spark, data_dir))


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair session open and close events to report each session's user, host and duration."""
    return logins.pair_sessions(_load_logs(spark, data_dir))


def lateral_movement_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts reachable from an indicator IP by successive logins, with the earliest arrival."""
    return logins.trace_lateral_movement(
        _load_logs(spark, data_dir), _load_attributes(spark, data_dir)
    )


def host_login_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank IP addresses by PageRank in the login graph to show where most login paths lead."""
    return logins.compute_login_page_rank(_load_logs(spark, data_dir))


def port_scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that probe at least twenty ports or addresses in one clock hour."""
    return network.detect_port_scans(_load_logs(spark, data_dir))


def beacon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that contact the same destination at regular intervals, a sign of C2 beaconing."""
    return network.detect_beacons(_load_logs(spark, data_dir))


def silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than twelve hours in which a host sent no logs."""
    return hosts.find_logging_gaps(_load_logs(spark, data_dir))


def host_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a host's log volume was far above or below its baseline."""
    return hosts.find_volume_outliers(_load_logs(spark, data_dir))


def rare_executables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List programs that ran on at most two hosts and flag known threats."""
    return hosts.find_rare_programs(
        _load_logs(spark, data_dir), _load_attributes(spark, data_dir)
    )


def indicator_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all stored logs for known indicators, and report where and when each was seen."""
    return sightings.find_sightings(
        _load_logs(spark, data_dir), _load_attributes(spark, data_dir)
    )


def hunt_new_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the logs for indicators that became active in a threat intelligence refresh."""
    responses = load_documents(spark, data_dir, "event_responses")
    new_indicators = sightings.find_newly_active_indicators(
        responses, _load_attributes(spark, data_dir)
    )
    return sightings.find_hits_by_host(_load_logs(spark, data_dir), new_indicators)


def indicator_prefilter(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store a shareable Bloom filter of all indicators (no plaintext) and apply it to the logs."""
    bloom_filter = build_bloom_filter(
        select_indicators(_load_attributes(spark, data_dir)), "indicator"
    )
    stored_filter = store_result(bloom_filter, root, "intel/indicator_filter")
    return sightings.apply_bloom_filter(_load_logs(spark, data_dir), stored_filter)


def network_block_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logged IP addresses against CIDR indicators and report the most specific block."""
    return sightings.match_cidr_blocks(
        _load_logs(spark, data_dir), _load_attributes(spark, data_dir)
    )


def domain_suffix_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DNS queries for indicator domains or any of their subdomains."""
    return sightings.match_domains(
        _load_logs(spark, data_dir), _load_attributes(spark, data_dir)
    )


def indicator_state_at_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich allowed connections with their destination's latest stream report as of log time."""
    messages = load_documents(spark, data_dir, "hub_messages")
    return sightings.enrich_connections_with_reports(
        _load_logs(spark, data_dir), messages
    )
