"""A naive Bayes classifier for rows with an array of ``terms`` and a string ``label``.

The model is a table of example counts per ``label`` and ``term``. Training is an aggregation and
scoring is a join, so there is no limit on the vocabulary size or the number of labels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs
from vigilake.operators.joins import skew_safe_join
from vigilake.storage.scratch import materialize

# Add the empty term to every row. It carries the class prior and joins each row to every label.
_ALL_TERMS = "array_sort(array_union(terms, array('')))"
_TERM_SET_HASH = f"unhex(md5(to_json({_ALL_TERMS}))) AS _bag"
_ROWS_PER_TASK = 50_000
_BROADCAST_WEIGHTS = 100_000


def train_classifier(examples: DataFrame) -> DataFrame:
    """Count the ``uses`` of each ``term`` per ``label``; empty if no example is labelled."""
    return (
        examples.where("label IS NOT NULL")
        .selectExpr("label", f"explode({_ALL_TERMS}) AS term")
        .groupBy("label", "term")
        .agg(F.expr("count(*) AS uses"))
    )


def classify(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its ``probability``; both are null if the model is empty.

    Rows with the same terms are scored once. Out-of-vocabulary terms are ignored, and term counts
    use Laplace (add-one) smoothing.
    """
    rows = materialize(rows.selectExpr("*", _TERM_SET_HASH))
    vocabulary = model.select("term").distinct()
    smoothed_total = f"sum(if(term = '', 0, uses)) + {vocabulary.count()} AS total"
    label_totals = model.groupBy("label").agg(F.expr(smoothed_total))
    # A known term's log-likelihood is gain - cost. The cost (log denominator) is constant per
    # label, and the gain (log numerator) is zero if the term never occurs with that label.
    weights = materialize(
        skew_safe_join(model, label_totals, ["label"]).selectExpr(
            "label",
            "term",
            "uses",
            "ln(uses + int(term != '')) AS gain",
            "ln(total) AS cost",
            "term != '' AND row_number() OVER (PARTITION BY term ORDER BY label) = 1 AS counted",
        )
    )
    n_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() // _ROWS_PER_TASK,
    )
    terms = (
        rows.selectExpr("_bag", f"{_ALL_TERMS} AS terms")
        .distinct()
        .repartition(n_tasks, "_bag")
        .selectExpr("_bag", "explode(terms) AS term")
    )
    predictions = (
        _join_weights(terms, weights)
        .groupBy("_bag", "label")
        .agg(
            *exprs(
                "sum(gain) AS gain", "max(cost) AS cost", "count_if(counted) AS known"
            )
        )
        .selectExpr(
            "_bag",
            "label",
            "gain - sum(known) OVER (PARTITION BY _bag) * cost AS belief",
        )
        .selectExpr("*", "exp(belief - max(belief) OVER (PARTITION BY _bag)) AS odds")
        .groupBy("_bag")
        .agg(
            *exprs(
                "max(struct(odds, label)).label AS predicted",
                "1 / sum(odds) AS probability",
            )
        )
    )
    return skew_safe_join(rows, predictions, ["_bag"], "left").drop("_bag")


def _join_weights(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Join terms to their weights, broadcasting the most frequent and shuffling only the rest.

    Frequent terms are hot keys: they occur in most rows, so a task that received one in a shuffle
    would hold a partial sum for each of those rows.
    """
    n_labels = weights.select("label").distinct().count()
    frequent_terms = (
        weights.groupBy("term")
        .agg(F.expr("sum(uses) AS uses"))
        .orderBy(F.desc("uses"), "term")
        .limit(_BROADCAST_WEIGHTS // max(n_labels, 1))
        .select("term")
        .hint("broadcast")
    )
    broadcast_joined = terms.join(
        F.broadcast(weights.join(frequent_terms, "term")), "term"
    )
    rare_terms = terms.join(frequent_terms, "term", "left_anti")
    return broadcast_joined.unionByName(skew_safe_join(rare_terms, weights, ["term"]))
