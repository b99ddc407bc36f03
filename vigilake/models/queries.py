"""Train each model on a dataset and apply it.

Classifiers are stored under ``root``, which defaults to a scratch directory; see
:func:`vigilake.models.store.load_model` for scoring new rows with them later.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vigilake.functions.times import timestamp_literal
from vigilake.models import examples
from vigilake.models.anomalies import host_day_scores
from vigilake.models.classifier import classify, train_classifier
from vigilake.models.clusters import cluster_hosts
from vigilake.models.forecast import forecast_week
from vigilake.models.rules import association_rules, technique_baskets
from vigilake.models.store import save_model
from vigilake.models.templates import mine_templates
from vigilake.records.decode import MESSAGE_KEY
from vigilake.sources.dataset import load, load_documents
from vigilake.storage.scratch import materialize

TRAINING_END = datetime(2024, 3, 22)
DOMAIN_TRAINING_END = datetime(2024, 3, 15)


def _train_and_store(training_df: DataFrame, root: str | None, name: str) -> DataFrame:
    return save_model(train_classifier(training_df), root, name)


def predict_log_severity(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    until: datetime = TRAINING_END,
) -> DataFrame:
    """Train on log text before ``until`` and predict severity for later and unlabelled lines."""
    lines = examples.severity_examples(load(spark, data_dir, "syslog_stored"))
    is_training = (
        f"label IS NOT NULL AND timegenerated_utc < {timestamp_literal(until)}"
    )
    model = _train_and_store(lines.where(is_training), root, "log_severity")
    return classify(lines.where(f"({is_training}) IS NOT TRUE"), model).selectExpr(
        "record_id", "timegenerated_utc", "syslogmessage", "label", "predicted"
    )


def predict_threat_type(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    until: datetime = TRAINING_END,
) -> DataFrame:
    """Train on indicator descriptions and tags; predict threat types outside the training set."""
    messages = load_documents(spark, data_dir, "hub_messages")
    records = materialize(examples.threat_type_examples(messages))
    is_training = f"label IS NOT NULL AND enqueued_time < {timestamp_literal(until)}"
    model = _train_and_store(records.where(is_training), root, "threat_type")
    return classify(records.where(f"NOT ({is_training})"), model).selectExpr(
        *MESSAGE_KEY, "record_position", "label", "predicted", "probability"
    )


def score_suspicious_domains(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    until: datetime = DOMAIN_TRAINING_END,
) -> DataFrame:
    """Train an n-gram classifier and score all queried domains to find suspicious unlisted ones."""
    logs, attributes = (
        load(spark, data_dir, n) for n in ("syslog_stored", "intel_attributes")
    )
    is_held_out = f"first_lookup >= {timestamp_literal(until)} AS held_out"
    domains = materialize(
        examples.domain_examples(logs, attributes).selectExpr("*", is_held_out)
    )
    model = _train_and_store(domains.where("NOT held_out"), root, "domain_spelling")
    listed_probability = "if(predicted = 'listed', probability, 1 - probability)"
    return classify(domains, model).selectExpr(
        "domain", "listed", "held_out", f"coalesce({listed_probability}, 0.5D) AS score"
    )


def cluster_host_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts by log profile and report each host's distance from its cluster."""
    return cluster_hosts(load(spark, data_dir, "syslog_stored"))


def forecast_log_volume(
    spark: SparkSession, data_dir: str, start: datetime = TRAINING_END
) -> DataFrame:
    """Forecast a week of hourly log volume per facility, alongside the actual counts."""
    return forecast_week(load(spark, data_dir, "syslog_stored"), start)


def score_host_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily anomaly score for each host against its baseline activity."""
    return host_day_scores(load(spark, data_dir, "syslog_stored"))


def technique_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between co-occurring attack techniques to guide investigations."""
    return association_rules(
        technique_baskets(load_documents(spark, data_dir, "hub_messages"))
    )


def mine_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each free-text log line to a template and extract its variable tokens."""
    columns = ["record_id", "timegenerated_utc", "computer", "syslogmessage"]
    return mine_templates(load(spark, data_dir, "syslog_stored").select(columns))
