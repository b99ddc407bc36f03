"""Perplexity scoring with a class-based n-gram model (Brown et al., 1992).

A word's probability is P(class | preceding classes) * P(word | class). Transitions are smoothed by
Witten-Bell interpolation. The rare-word class reserves probability mass for out-of-vocabulary
(OOV) words based on the number of singletons, so every text has a finite score.

Text is split on ASCII whitespace with A-Z lowercased, and one end token is appended.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm import arrays
from vigilake.llm.frames import document_id, materialize_to_scratch, text_or_empty
from vigilake.llm.word_classes import (
    END,
    RARE,
    cluster_words,
    count_cells,
    lookup_word_indices,
    split,
)

_BYTES_PER_ENTRY = 13


@dataclass(frozen=True)
class Settings:
    """Model hyperparameters and execution settings.

    Attributes:
        order: Class n-gram order; the transition table has ``n_classes ** order`` cells.
        seed_words: Number of words clustered by the exchange algorithm before assigning the rest.
        min_count: Words with a lower count stay in the rare-word class.
        lookup_bytes: Size limit for the lookup table of frequent words sent to every task. The
            remaining words are resolved with a join. Does not affect results.
    """

    n_classes: int = 64
    order: int = 3
    seed_words: int = 1024
    min_count: int = 3
    lookup_bytes: int = 16 << 20


@dataclass(frozen=True)
class ClassModel:
    """A vocabulary table of ``word``, ``count`` and ``word_class``, and fixed-size class tables.

    ``class_weights`` holds the emission probability denominators and ``unknown_weight`` is the
    numerator for an OOV word. The last axis of ``transitions`` indexes the next class.
    """

    settings: Settings
    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    unknown_weight: int
    class_weights: np.ndarray
    transitions: np.ndarray


def train_and_score(
    docs: DataFrame, train_filter: Column | None = None, settings: Settings = Settings()
) -> tuple[ClassModel, DataFrame]:
    """Train on rows matching ``train_filter``, then score all rows as in :func:`score_documents`.

    Duplicate rows are counted separately. With no training rows, every word is OOV.
    """
    flagged_docs = _flag_training_rows(
        docs, F.lit(True) if train_filter is None else train_filter
    )
    vocabulary = cluster_words(
        flagged_docs.where("learned"),
        settings.n_classes,
        settings.seed_words,
        settings.min_count,
    )
    classified = materialize_to_scratch(
        _assign_word_classes(flagged_docs, vocabulary, settings.lookup_bytes)
    )
    counts = count_cells(
        classified.where("learned").selectExpr("classes AS text"),
        settings.n_classes**settings.order,
        lambda block: _encode_class_ngrams(
            arrays.flatten_bytes(block["text"])[0], settings
        ),
    ).reshape([settings.n_classes] * settings.order)

    singleton_count = F.count_if(F.expr(f"count = 1 AND word_class != {END}"))
    n_words, n_singletons = vocabulary.agg(F.count("*"), singleton_count).first()
    class_weights = counts.reshape(-1, settings.n_classes).sum(axis=0)
    class_weights[RARE] += n_singletons + 1
    class_weights[END] = max(class_weights[END], 1)
    transitions = _smooth_witten_bell(counts, class_weights > 0)
    model = ClassModel(
        settings,
        vocabulary,
        int(counts.sum()),
        n_words,
        n_singletons + 1,
        class_weights,
        transitions,
    )
    return model, _compute_scores(classified, model)


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each document in full, producing one output row per input row regardless of id.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (the log10
    probability), ``perplexity`` and ``unigram_score`` (the log10 probability under an add-one
    smoothed unigram baseline). Null or empty text is scored as a single end token. Other columns
    are ignored, and empty input returns no rows.
    """
    flagged_docs = _flag_training_rows(docs, F.lit(False))
    return _compute_scores(
        _assign_word_classes(
            flagged_docs, model.vocabulary, model.settings.lookup_bytes
        ),
        model,
    )


def _flag_training_rows(docs: DataFrame, is_training: Column) -> DataFrame:
    return docs.select(
        document_id(), is_training.alias("learned"), text_or_empty().alias("text")
    )


def _assign_word_classes(
    docs: DataFrame, vocabulary: DataFrame, lookup_bytes: int
) -> DataFrame:
    """Compute each row's ``classes`` (one byte per token) and sums of log training counts."""
    min_lookup_count = _min_count_for_budget(vocabulary, lookup_bytes)
    lookup_table = vocabulary.where(F.col("count") >= min_lookup_count).toArrow()
    words = lookup_table["word"].combine_chunks().cast(pa.binary())
    counts = np.append(lookup_table["count"].to_numpy(), 0)
    classes = np.append(lookup_table["word_class"].to_numpy(), RARE).astype(np.uint8)

    def classify_frequent_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches, arrays.BLOCK_BYTES):
            distinct_words, codes, offsets = split(block)
            lookup_indices = lookup_word_indices(distinct_words, words)
            word_counts = counts[lookup_indices]
            unmatched_indices = np.flatnonzero((word_counts == 0)[codes])
            unmatched_offsets = np.searchsorted(unmatched_indices, offsets)
            positions = unmatched_indices - np.repeat(
                offsets[:-1], np.diff(unmatched_offsets)
            )
            unmatched_tokens = arrays.struct_array(
                place=positions, word=distinct_words.take(codes[unmatched_indices])
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "learned": block["learned"],
                    "classes": arrays.binary_array(
                        classes[lookup_indices][codes], offsets
                    ),
                    "n_known": np.diff(offsets) - np.diff(unmatched_offsets),
                    "log_counts": arrays.run_sums(
                        np.log10(np.maximum(word_counts, 1))[codes], offsets
                    ),
                    "log_add_one": arrays.run_sums(
                        np.log10(word_counts + 1)[codes], offsets
                    ),
                    "others": arrays.list_array(unmatched_tokens, unmatched_offsets),
                }
            )

    @F.arrow_udf("binary")
    def apply_class_patches(sequences: pa.Array, patch_lists: pa.Array) -> pa.Array:
        (data, offsets), (patches, patch_offsets) = arrays.flatten_bytes(
            sequences
        ), arrays.flatten_lists(patch_lists)
        data = data.copy()
        data[np.repeat(offsets[:-1], np.diff(patch_offsets)) + (patches >> 8)] = (
            patches % 256
        )
        data[offsets[1:] - 1] = END
        return arrays.binary_array(data, offsets)

    partially_classified = materialize_to_scratch(
        docs.mapInArrow(
            classify_frequent_words,
            "doc_id long, learned boolean, classes binary, n_known long, log_counts double, "
            "log_add_one double, others array<struct<place: long, word: binary>>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    patches_by_row = (
        partially_classified.selectExpr("row", "inline(others)")
        .join(vocabulary.where(F.col("count") < min_lookup_count), "word")
        .selectExpr("row", "count", "place * 256 + word_class AS patch")
        .repartition("row")
        .groupBy("row")
        .agg(
            F.collect_list("patch").alias("patches"),
            F.expr("sum(log10(count)) AS more_counts"),
            F.expr("sum(log10(count + 1)) AS more_add_one"),
        )
    )
    return (
        partially_classified.drop("others")
        .join(patches_by_row, "row", "left")
        .select(
            "doc_id",
            "learned",
            apply_class_patches("classes", "patches").alias("classes"),
            F.expr("n_known + zeroifnull(array_size(patches)) AS n_known"),
            F.expr("log_counts + zeroifnull(more_counts) AS log_counts"),
            F.expr("log_add_one + zeroifnull(more_add_one) AS log_add_one"),
        )
    )


def _min_count_for_budget(vocabulary: DataFrame, budget_bytes: int) -> float:
    """Return the lowest power-of-two count threshold whose words fit in ``budget_bytes``."""
    count_buckets = vocabulary.groupBy(F.expr("length(bin(count)) - 1 AS band"))
    min_count = float("inf")
    for bucket, size in sorted(
        count_buckets.agg(F.sum(F.length("word") + _BYTES_PER_ENTRY)).collect()
    )[::-1]:
        if (budget_bytes := budget_bytes - size) < 0:
            break
        min_count = 2**bucket
    return min_count


def _encode_class_ngrams(classes: np.ndarray, settings: Settings) -> np.ndarray:
    """Encode each token's class n-gram as an integer, left-padding each text with ``END``."""
    ngram_ids = classes.astype(np.int64)
    prev_classes = np.roll(classes, 1)
    for lag in range(1, settings.order):
        ngram_ids += prev_classes.astype(np.int64) * settings.n_classes**lag
        prev_classes = np.where(prev_classes == END, END, np.roll(prev_classes, 1))
    return ngram_ids


def _smooth_witten_bell(counts: np.ndarray, support_mask: np.ndarray) -> np.ndarray:
    """Return the Witten-Bell interpolated next-class distribution for each history.

    The lower-order distribution is weighted by the history's number of distinct successors.
    """
    lower_order = (
        _smooth_witten_bell(counts.sum(axis=0), support_mask)
        if counts.ndim > 1
        else support_mask
    )
    n_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    interpolated = counts + n_successors * lower_order / lower_order.sum(
        axis=-1, keepdims=True
    )
    return interpolated / interpolated.sum(axis=-1, keepdims=True)


def _compute_scores(classified: DataFrame, model: ClassModel) -> DataFrame:
    settings = model.settings
    class_factors = model.transitions / np.maximum(model.class_weights, 1)
    log_class_factors = np.log10(
        class_factors, where=class_factors > 0, out=np.zeros_like(class_factors)
    ).ravel()

    @F.arrow_udf("double")
    def score_class_sequences(sequences: pa.Array) -> pa.Array:
        scores = []
        for block in arrays.iter_text_blocks(
            [pa.record_batch({"text": sequences})], 1 << 20
        ):
            classes, offsets = arrays.flatten_bytes(block["text"])
            scores.append(
                arrays.run_sums(
                    log_class_factors[_encode_class_ngrams(classes, settings)], offsets
                )
            )
        return pa.array(np.concatenate(scores))

    n_tokens = F.length("classes").cast("long")
    log_oov_weight = (n_tokens - F.col("n_known")) * F.log10(
        F.lit(model.unknown_weight)
    )
    log_add_one_total = F.log10(F.lit(model.n_tokens + model.n_words + 1))
    scored = classified.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        "n_known",
        (F.col("log_add_one") - n_tokens * log_add_one_total).alias("unigram_score"),
        (score_class_sequences("classes") + F.col("log_counts") + log_oov_weight).alias(
            "score"
        ),
    )
    return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
