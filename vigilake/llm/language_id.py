"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one (method C, with exclusions). The model is static, so
a text's code length is a sum of table lookups. The language with the shortest code is predicted.

ASCII letters are lowercased, and each text's initial context is padded with zero bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.llm import arrays
from vigilake.llm.frames import (
    add_struct_fields,
    document_id,
    materialize_to_scratch,
    text_or_empty,
)
from vigilake.operators.joins import skew_safe_join

UNDETERMINED = "und"
_MAX_ORDER = 6
_BYTES_PER_BATCH = 2 << 20


class _ContextTreeLevel(NamedTuple):
    """One level of a context tree. Each n-gram is a context followed by the encoded byte."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, list[_ContextTreeLevel]]


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    sample_rows: int = 20_000,
    sample_bytes: int = 8 << 20,
) -> LanguageModel:
    """Train a context tree for each non-null ``lang`` on the texts that contain a letter.

    The trees are fitted on a reproducible random sample of whole texts, balanced across languages
    and capped at ``sample_rows`` rows and ``sample_bytes`` bytes. This bounds the size of the model
    sent to tasks. If all of a language's texts exceed its byte budget, the shortest is used.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(compute.equal(batch["lang"], lang))
                for ngrams, _ in _iter_ngrams(texts, order):
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        [pa.repeat(lang, len(ngrams)), ngrams, counts], columns
                    )

    columns = ["lang", "gram", "n"]
    sample = _sample_documents(docs, sample_rows, sample_bytes)
    partial_counts = sample.mapInArrow(count_ngrams, "lang string, gram long, n long")
    totals = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    trees = {
        lang: _build_context_tree(rows["gram"].to_numpy(), rows["n"].to_numpy(), order)
        for lang, rows in totals.groupby("lang")
    }
    return LanguageModel(order, trees)


def code_lengths(text: Column, model: LanguageModel) -> Column:
    """Compute the exact code length of the full text, in bits, for each language in the model."""

    @F.arrow_udf("array<double>")
    def ppm_bits(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), len(model.trees)))
        for ngrams, offsets in _iter_ngrams(texts, model.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(int)
            for lang_idx, tree in enumerate(model.trees.values()):
                bits[:, lang_idx] += arrays.run_sums(
                    _ngram_code_lengths(tree, distinct)[codes], offsets
                )
        return arrays.list_array(
            bits.ravel(), np.arange(len(texts) + 1) * len(model.trees)
        )

    return ppm_bits(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` columns, based only on the full text.

    The score is the predicted language's posterior probability among all languages and a uniform
    baseline of eight bits per byte, so text in an unseen script scores near 0. Ties are broken by
    language name. Texts that are null or contain no letters get ``und`` with score 0, as do all
    texts if the model has no languages. Rows are processed independently, so null ids, duplicate
    rows and empty tables pass through. Existing columns with these three names are replaced.
    """
    return add_struct_fields(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, whose text contains a letter and scores at least ``min_score``.

    If the model has no languages, every row whose text contains a letter is kept.
    """
    return docs.where(
        _predict_language(model).score >= min_score if model.trees else _has_letter()
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    def make_prediction(lang: Column, score: Column, bits_per_byte: Column) -> Column:
        return F.struct(
            lang.alias("lang_pred"),
            score.alias("score"),
            bits_per_byte.alias("bits_per_byte"),
        )

    undetermined = make_prediction(
        F.lit(UNDETERMINED), F.lit(0.0), F.lit(None).cast("double")
    )
    if not model.trees:
        return undetermined

    def select_best_language(bits: Column) -> Column:
        min_bits = F.array_min(bits)
        n_bytes = F.octet_length(text_or_empty())
        candidate_bits = F.array_append(bits, n_bytes * 8.0)
        normalizer = F.aggregate(
            candidate_bits, F.lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
        )
        lang = F.element_at(
            F.lit(list(model.trees)), F.array_position(bits, min_bits).cast("int")
        )
        return F.when(
            _has_letter(), make_prediction(lang, 1 / normalizer, min_bits / n_bytes)
        ).otherwise(undetermined)

    return F.transform(
        F.array(code_lengths(text_or_empty(), model)), select_best_language
    )[0]


def _sample_documents(docs: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample row hashes by language, then fetch their texts, to avoid shuffling the corpus text."""
    lang = F.col("lang").cast("string").alias("lang")
    labelled = docs.select(document_id(), lang, text_or_empty().alias("text")).dropna(
        subset="lang"
    )
    labelled = labelled.where(_has_letter()).withColumn(
        "lot", F.xxhash64("doc_id", "lang", "text")
    )
    row_hashes = materialize_to_scratch(
        labelled.selectExpr("lang", "lot", "octet_length(text) AS size").distinct()
    )
    lang_stats = row_hashes.groupBy("lang").agg(
        F.count("*").alias("rows"), F.min("size").alias("least")
    )
    bytes_per_lang = max_bytes // max(lang_stats.count(), 1)

    eligible = skew_safe_join(row_hashes, lang_stats, ["lang"]).where(
        f"size <= greatest({bytes_per_lang}, least)"
    )
    sort_keys = [F.expr("abs(double(lot)) * rows"), "lot"]
    candidates = eligible.orderBy(*sort_keys).limit(max_rows)
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy(*sort_keys)
    )
    sampled_hashes = (
        candidates.withColumn("used", cumulative_bytes)
        .where(f"used <= greatest({bytes_per_lang}, size)")
        .select("lot")
    )
    return (
        labelled.join(F.broadcast(sampled_hashes), "lot", "left_semi")
        .distinct()
        .select("lang", "text")
    )


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of ``order + 1``-byte n-grams, with the text offsets in each batch."""
    data, offsets = arrays.flatten_bytes(texts)
    padded = bytes(7) + data.tobytes().lower()
    for start in range(0, len(data), _BYTES_PER_BATCH):
        size = min(_BYTES_PER_BATCH, len(data) - start)
        ngrams = np.ndarray(size, ">i8", padded, start, strides=1) & _low_bytes_mask(
            order + 1
        )
        for depth in range(order):
            prefix_idx = offsets[:-1] - start + depth
            ngrams[
                prefix_idx[(prefix_idx >= 0) & (prefix_idx < size)]
            ] &= _low_bytes_mask(depth + 1)
        yield ngrams, np.clip(offsets - start, 0, size)


def _build_context_tree(
    longest_ngrams: np.ndarray, longest_counts: np.ndarray, order: int
) -> list[_ContextTreeLevel]:
    """Compute code lengths at every depth from the counts of the longest n-grams.

    A context's escape count is the number of distinct bytes observed after it. Those bytes are
    excluded at the next lower order, which shortens all other codes there equally, so the saving is
    subtracted from the escape cost. The fallback below order 0 is uniform over all bytes.
    """
    tree = []
    lower_ngrams = np.arange(256)
    lower_probs = np.full(256, 1 / 256)
    for depth in range(order + 1):
        ngrams, ngram_idx = np.unique(
            longest_ngrams & _low_bytes_mask(depth + 1), return_inverse=True
        )
        counts = np.bincount(ngram_idx, longest_counts)
        contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
        escape_counts = np.bincount(context_idx)
        totals = np.bincount(context_idx, counts) + escape_counts
        probs = counts / totals[context_idx]
        lower_idx = np.searchsorted(
            lower_ngrams, ngrams & _low_bytes_mask(max(depth, 1))
        )
        remaining_mass = np.maximum(
            1 - np.bincount(context_idx, lower_probs[lower_idx]), 1e-300
        )
        escape_bits = np.log2(totals * remaining_mass / escape_counts)
        tree.append(_ContextTreeLevel(ngrams, -np.log2(probs), contexts, escape_bits))
        lower_ngrams, lower_probs = ngrams, probs
    return tree


def _ngram_code_lengths(
    tree: list[_ContextTreeLevel], ngrams: np.ndarray
) -> np.ndarray:
    """Compute the code length of each n-gram's last byte, backing off from the longest context."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for depth, level in reversed(list(enumerate(tree))):
        suffixes = ngrams[pending] & _low_bytes_mask(depth + 1)
        indices, ngram_found = _lookup_sorted(level.grams, suffixes)
        bits[pending[ngram_found]] += level.gram_bits[indices]
        pending = pending[~ngram_found]
        indices, context_found = _lookup_sorted(
            level.contexts, suffixes[~ngram_found] >> 8
        )
        bits[pending[context_found]] += level.escape_bits[indices]
    bits[pending] += 8
    return bits


def _lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``sorted_keys`` and a mask of the ``values`` found."""
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    found = sorted_keys[indices] == values
    return indices[found], found


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1
