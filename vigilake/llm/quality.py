"""Document quality scoring with interpretable rules over text statistics.

The statistics and the rules are built-in column expressions. Scoring takes a single pass with no
Python UDFs or shuffle, and computes only the statistics that the rules use.
"""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.frames import add_struct_fields, document_id, text_or_empty
from vigilake.llm.rule_ensemble import RuleEnsemble, fit_rules
from vigilake.llm.spans import let
from vigilake.operators.joins import skew_safe_join


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def _char_ratio(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda marks, n_chars: _safe_ratio(
        F.regexp_count(marks, F.lit(pattern)), n_chars
    )


def _duplicate_ratio(items: Column) -> Column:
    return _safe_ratio(F.size(items) - F.size(F.array_distinct(items)), F.size(items))


def _duplicate_trigram_ratio(words: Column, _: Column) -> Column:
    def hash_trigram(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))

    return let(F.transform(words, hash_trigram), _duplicate_ratio)


def _terminal_punctuation_ratio(lines: Column, _: Column) -> Column:
    punctuated_lines = F.filter(
        lines, lambda line: F.right(line, F.lit(1)).isin(*'.!?"。')
    )
    return _safe_ratio(F.size(punctuated_lines), F.size(lines))


# Intermediate views of the text, each shared by several statistics.
_VIEWS: dict[str, Callable[[Column], Column]] = {
    "words": lambda text: F.regexp_extract_all(text, F.lit(r"\S+"), 0),
    "lines": lambda text: F.regexp_extract_all(text, F.lit(r"[^\r\n]+"), 0),
    "marks": lambda text: F.regexp_replace(text, r"[\p{Ll}\s]+", ""),
}

# Maps each statistic to its view name and a function of that view and the character count.
STATISTICS: dict[str, tuple[str, Callable[[Column, Column], Column]]] = {
    "n_words": ("words", lambda words, n_chars: F.size(words)),
    "chars_per_word": (
        "words",
        lambda words, n_chars: _safe_ratio(n_chars, F.size(words)),
    ),
    "repeated_words": ("words", lambda words, n_chars: _duplicate_ratio(words)),
    "repeated_triples": ("words", _duplicate_trigram_ratio),
    "chars_per_line": (
        "lines",
        lambda lines, n_chars: _safe_ratio(n_chars, F.size(lines)),
    ),
    "repeated_lines": ("lines", lambda lines, n_chars: _duplicate_ratio(lines)),
    "closed_lines": ("lines", _terminal_punctuation_ratio),
    "capitals": ("marks", _char_ratio(r"\p{Lu}")),
    "digits": ("marks", _char_ratio(r"\p{N}")),
    "stops": ("marks", _char_ratio("[.,;:。，]")),
    "exclamations": ("marks", _char_ratio("[!?]")),
    "symbols": ("marks", _char_ratio(r"""[^\p{L}\p{M}\p{N}.,;:。，!?'"()-]""")),
}


def text_statistics(text: Column, names: Iterable[str] = tuple(STATISTICS)) -> Column:
    """Return a struct of the named statistics for non-null text. All are 0 for empty text."""
    selected = {name: STATISTICS[name] for name in names}
    view_names = dict.fromkeys(view for view, _ in selected.values())
    views = F.struct(
        F.length(text).alias("chars"), *(_VIEWS[v](text).alias(v) for v in view_names)
    )

    def compute_statistics(view_struct: Column) -> Column:
        values = {
            name: func(view_struct[view], view_struct.chars)
            for name, (view, func) in selected.items()
        }
        return F.struct(
            *(value.cast("double").alias(name) for name, value in values.items())
        )

    return let(views, compute_statistics)


def train_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, **fit_kwargs
) -> RuleEnsemble:
    """Train a rule ensemble on ``labels``, which map ``doc_id`` to a ``quality`` of 0 or 1.

    The fit uses a deterministic random sample of at most ``sample_rows`` labelled rows; their
    statistics are collected to the driver, but not their text. Labels with a null, any other value
    or no matching document are ignored. Duplicate rows count once, and a document with both labels
    counts once per label. ``fit_kwargs`` are passed to
    :func:`~vigilake.llm.rule_ensemble.fit_rules`.
    """
    texts = docs.select(document_id(), text_or_empty().alias("text"))
    valid_labels = labels.select(document_id(), F.col("quality").cast("double")).where(
        "quality IN (0, 1)"
    )
    matched_labels = skew_safe_join(
        valid_labels.distinct(), texts.select("doc_id"), ["doc_id"], "left_semi"
    )
    sample_key = F.xxhash64("doc_id")
    sampled_labels = matched_labels.orderBy(sample_key, "doc_id", "quality").limit(
        sample_rows
    )

    features_df = add_struct_fields(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        text_statistics(F.col("text")),
    )
    training_df = features_df.drop("text").distinct()
    sample = (
        training_df.orderBy(sample_key, *training_df.columns)
        .limit(sample_rows)
        .toArrow()
    )
    statistics = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rules(statistics, np.asarray(sample["quality"]), **fit_kwargs)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Scores depend only on the text, which is not truncated; null text is scored as empty. A model
    trained on no labels returns 0.5. Rows are scored independently, so null ids, duplicate rows and
    empty tables pass through. Existing ``score`` and ``predicted`` columns are replaced.
    """

    def build_prediction(score: Column) -> Column:
        return F.struct(
            score.alias("score"), (score >= threshold).cast("int").alias("predicted")
        )

    score = let(text_statistics(text_or_empty(), model.statistics), model.probability)
    return add_struct_fields(docs, let(score, build_prediction))
