"""Association rules between the attack techniques of incidents."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from vigilake.records.decode import (
    ARRIVAL_ORDER,
    INCIDENT,
    records_of_type,
    dedupe_redeliveries,
)
from vigilake.storage.scratch import materialize

_RULE_SCHEMA = "antecedent string, consequent string, baskets bigint, confidence double, lift double"


def technique_baskets(messages: DataFrame) -> DataFrame:
    """Return each incident's distinct techniques as ``items``, skipping incidents with none."""
    techniques = "array_distinct(array_compact(AdditionalData.techniques)) AS items"
    incidents = records_of_type(messages, INCIDENT, ["AdditionalData"])
    baskets = incidents.selectExpr(*ARRIVAL_ORDER, techniques).where("size(items) > 0")
    return dedupe_redeliveries(baskets).select("items")


def association_rules(
    baskets: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 50),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine single-consequent association rules from frequent itemsets of any size."""
    baskets = materialize(baskets)
    total = baskets.count()
    min_count = max(min_baskets, math.ceil(min_support * total))
    if total < min_count:
        return baskets.sparkSession.createDataFrame([], _RULE_SCHEMA)
    # FPGrowth rounds minSupport * total up, so subtracting 0.5 yields exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / total, minConfidence=min_confidence
    )
    return fp_growth.fit(baskets).associationRules.selectExpr(
        "array_join(sort_array(antecedent), ',') AS antecedent",
        "consequent[0] AS consequent",
        f"bigint(round(support * {total})) AS baskets",
        "confidence",
        "lift",
    )
