"""Build the features (``terms``) and ``label`` used to train each classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import literal, literals
from vigilake.functions.text import strip_trailing_dot
from vigilake.intel.indicators import NOT_DELETED, distinct_indicators
from vigilake.logs.activity import select_activity
from vigilake.records.decode import (
    ARRIVAL_ORDER,
    INDICATOR,
    records_of_type,
    dedupe_redeliveries,
)
from vigilake.sources.text_logs import SEVERITIES


def _tokenize(text: str) -> str:
    """Return SQL that extracts lowercase words, skipping numbers (mostly noisy IDs and counts)."""
    word_pattern = literal(r"[\p{L}_]+")
    return f"regexp_extract_all(lower(coalesce({text}, '')), {word_pattern}, 0)"


def severity_examples(logs: DataFrame) -> DataFrame:
    """Extract message, facility and process features from log lines, labelled by severity."""
    source_terms = """array('facility:' || coalesce(facility, ''),
                      'process:' || coalesce(processname, ''))"""
    severity = "lower(severity_level)"
    return logs.selectExpr(
        "*",
        f"concat({_tokenize('syslogmessage')}, {source_terms}) AS terms",
        f"if({severity} IN ({literals(SEVERITIES)}), {severity}, NULL) AS label",
    )


def threat_type_examples(messages: DataFrame) -> DataFrame:
    """Extract description and tag features from indicator records, labelled by threat type."""
    records = records_of_type(
        messages, INDICATOR, ["Description", "Tags", "ThreatType"]
    )
    tags = f"transform({_tokenize('Tags')}, word -> 'tag:' || word)"
    return dedupe_redeliveries(records).selectExpr(
        *ARRIVAL_ORDER,
        f"concat({_tokenize('Description')}, {tags}) AS terms",
        "ThreatType AS label",
    )


def with_spelling(domains: DataFrame) -> DataFrame:
    """Add the character and character-class n-grams of each ``domain`` as ``terms``.

    The classes (vowel, consonant, digit) let the model distinguish pronounceable names from
    generated ones that were not in the training data.
    """
    padded = "'^' || domain || '$'"
    char_classes = (
        f"translate({padded}, 'aeiou0123456789bcdfghjklmnpqrstvwxyz', "
        f"'{'V' * 5}{'D' * 10}{'C' * 21}')"
    )
    ngrams = (
        f"transform(sequence(1, length(domain)), at -> substr({text}, at, {length}))"
        for text, length in (
            (padded, 3),
            (padded, 4),
            (char_classes, 3),
            (char_classes, 4),
        )
    )
    return domains.selectExpr("*", f"concat({', '.join(ngrams)}) AS terms")


def domain_examples(logs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Extract features for queried registered domains, labelled by whether they are ``listed``."""
    domain = f"substring_index({strip_trailing_dot('lower(query_name)')}, '.', -2)"
    listed = distinct_indicators(
        attributes, f"attribute_type = 'domain' AND {NOT_DELETED}"
    )
    return (
        select_activity(logs, ["dns_query"], ["eventtime_utc", "query_name"])
        .groupBy(F.expr(f"{domain} AS domain"))
        .agg(F.expr("min(eventtime_utc) AS first_lookup"))
        .where("domain != ''")
        .join(listed, F.expr("domain = indicator"), "left")
        .selectExpr("domain", "first_lookup", "indicator IS NOT NULL AS listed")
        .selectExpr("*", "if(listed, 'listed', 'unlisted') AS label")
        .transform(with_spelling)
    )
