"""Word class induction by exchange clustering (Kneser and Ney, 1993).

Each word is moved to the class that maximises the likelihood of a class bigram model. The most
frequent words, the *seeds*, are reassigned one at a time using their bigram counts until
convergence. All other words are then assigned in parallel, by scoring each word's neighbour counts
against those frozen counts (Uszkoreit and Brants, 2008). The full vocabulary is never collected to
the driver, so its size is not limited.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.llm import arrays
from vigilake.llm.frames import materialize_to_scratch, text_or_empty

# Reserved classes: END holds only the end-of-text token (the empty word). RARE holds unknown words
# and words too infrequent to cluster.
END, RARE, FIRST_CLASS = range(3)
MAX_CLASSES = 128


def cluster_words(
    docs: DataFrame, n_classes: int = 64, seed_words: int = 1024, min_count: int = 3
) -> DataFrame:
    """Return the materialized vocabulary: ``word`` (binary), ``count`` and ``word_class``."""
    if not FIRST_CLASS < n_classes <= MAX_CLASSES:
        raise ValueError(f"n_classes must be from {FIRST_CLASS + 1} to {MAX_CLASSES}")
    texts = docs.select(text_or_empty().alias("text"))
    seeds = _most_frequent_words(texts, seed_words)
    size = len(seeds) + 1

    def encode_seed_bigrams(block: pa.RecordBatch) -> np.ndarray:
        words = split(block)
        symbols = lookup_word_indices(words.vocabulary, seeds)[words.codes]
        return np.roll(symbols, 1) * size + symbols

    bigrams = count_cells(texts, size * size, encode_seed_bigrams).reshape(size, size)
    seed_classes, class_bigrams = exchange_clustering(bigrams, n_classes)

    def assign_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, neighbours in _sum_by_word(batches, 2 * n_classes):
            counts = neighbours[:, :n_classes].sum(axis=1).astype(np.int64)
            classes = seed_classes[lookup_word_indices(words, seeds)]
            to_assign = (classes == RARE) & (counts >= min_count)
            classes[to_assign] = exchange_gains(
                class_bigrams, neighbours[to_assign]
            ).argmax(axis=1)
            yield pa.record_batch(
                {"word": words, "count": counts, "word_class": classes}
            )

    partial_counts = texts.mapInArrow(
        lambda batches: _neighbour_classes(batches, seeds, seed_classes, n_classes),
        "word binary, neighbours binary, counts array<int>",
    )
    by_word = partial_counts.repartition("word").sortWithinPartitions("word")
    return materialize_to_scratch(
        by_word.mapInArrow(assign_classes, "word binary, count long, word_class byte")
    )


def exchange_clustering(
    bigrams: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster until convergence and return each symbol's class and the class bigram counts.

    The first symbol is the end-of-text token, and the last represents all non-seed words.
    """
    classes = (
        FIRST_CLASS + np.arange(len(bigrams)) % (n_classes - FIRST_CLASS)
    ).astype(np.int8)
    classes[[0, -1]] = END, RARE
    membership = np.eye(n_classes)[classes]
    class_bigrams = membership.T @ bigrams @ membership

    def update_counts(word_class: int, sign: int) -> None:
        class_bigrams[:, word_class] += sign * left_counts
        class_bigrams[word_class] += sign * right_counts
        class_bigrams[word_class, word_class] += sign * self_count

    moved = True
    while moved:
        moved = False
        for word in range(1, len(bigrams) - 1):
            old_class, self_count = classes[word], bigrams[word, word]
            left_counts = np.bincount(classes, bigrams[:, word], n_classes)
            right_counts = np.bincount(classes, bigrams[word], n_classes)
            left_counts[old_class] -= self_count
            right_counts[old_class] -= self_count
            update_counts(old_class, -1)
            (gains,) = exchange_gains(
                class_bigrams, np.append(left_counts, right_counts)[None], self_count
            )
            # Ignore gains that may be rounding error, which could cause endless oscillation.
            if gains.max() - gains[old_class] > 1e-9 * class_bigrams.sum() + 1e-6:
                classes[word], moved = gains.argmax(), True
            update_counts(classes[word], 1)
    return classes, class_bigrams


def exchange_gains(
    class_bigrams: np.ndarray, neighbours: np.ndarray, self_count: float = 0
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word to each class (``-inf`` if reserved).

    Args:
        class_bigrams: Bigram counts between classes, excluding the word.
        neighbours: For each word, the counts of each preceding class, then of each following class.
        self_count: Number of times the word follows itself.
    """
    left_counts, right_counts = np.hsplit(neighbours, 2)
    table = np.vstack([class_bigrams, class_bigrams.T])
    word, cell = np.nonzero(neighbours)
    deltas = (
        _n_log_n(table[cell] + neighbours[word, cell, None]) - _n_log_n(table)[cell]
    )
    word_starts = arrays.run_offsets(word)[:-1]
    gains = np.zeros(left_counts.shape)
    gains[word[word_starts]] = np.add.reduceat(deltas, word_starts)

    diagonal = np.diag(class_bigrams)
    class_totals = class_bigrams.sum(axis=0)
    gains += _n_log_n(diagonal + left_counts + right_counts + self_count) + _n_log_n(
        diagonal
    )
    gains -= _n_log_n(diagonal + left_counts) + _n_log_n(diagonal + right_counts)
    class_totals = class_totals + right_counts
    word_counts = left_counts.sum(axis=1, keepdims=True) + self_count
    gains -= 2 * (_n_log_n(class_totals + word_counts) - _n_log_n(class_totals))
    gains[:, :FIRST_CLASS] = -np.inf
    return gains


def split(block: pa.RecordBatch) -> arrays.TokenizedTexts:
    return arrays.split_words(block["text"], arrays.WHITE_SPACE)


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` if it is missing."""
    return (
        compute.index_in(words, value_set=vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
    )


def count_cells(
    texts: DataFrame, size: int, get_cells: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Count occurrences of each of ``size`` cells across all blocks, pre-aggregating per task."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for block in arrays.iter_text_blocks(batches, arrays.BLOCK_BYTES):
            totals += np.bincount(get_cells(block), minlength=size)
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    cells, counts = (
        texts.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(cells.to_numpy(), counts.to_numpy(), size).astype(float)


def _most_frequent_words(texts: DataFrame, limit: int) -> pa.Array:
    """Return the empty word followed by the ``limit`` most frequent non-empty words."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(split, arrays.iter_text_blocks(batches, arrays.BLOCK_BYTES)):
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.codes)}
            )

    partial_counts = texts.mapInArrow(count_words, "word binary, n long")
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    top_words = (
        counts.where("word != X''").orderBy(F.desc("n"), "word").limit(limit).collect()
    )
    return pa.array([b"", *(bytes(row.word) for row in top_words)], pa.binary())


def _neighbour_classes(
    batches: Iterable[pa.RecordBatch],
    seeds: pa.Array,
    seed_classes: np.ndarray,
    n_classes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield per-block counts of the classes that precede and follow each word."""
    for vocabulary, codes, _ in map(
        split, arrays.iter_text_blocks(batches, arrays.BLOCK_BYTES)
    ):
        classes = seed_classes[lookup_word_indices(vocabulary, seeds)][codes]
        word_keys = codes.astype(np.int64) << 8
        pair_keys = [
            word_keys + np.roll(classes, 1),
            word_keys + n_classes + np.roll(classes, -1),
        ]
        cells, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        offsets = arrays.run_offsets(cells >> 8)
        yield pa.record_batch(
            {
                "word": vocabulary,
                "neighbours": arrays.binary_array(cells.astype(np.uint8), offsets),
                "counts": arrays.list_array(counts.astype(np.int32), offsets),
            }
        )


def _sum_by_word(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum the neighbour counts of each word over rows sorted by word.

    Only the last word of a batch is buffered, since its rows may continue in the next batch.
    """
    pending_word = pa.array([], pa.binary())
    pending_sums = np.zeros((0, width))
    for batch in batches:
        encoded = pa.concat_arrays(
            [pending_word, batch["word"].cast(pa.binary())]
        ).dictionary_encode()
        words = encoded.dictionary
        codes = encoded.indices.to_numpy()[len(pending_word) :]
        neighbours, offsets = arrays.flatten_bytes(batch["neighbours"])
        cells = np.repeat(codes.astype(np.int64) * width, np.diff(offsets)) + neighbours
        sums = np.bincount(
            cells, batch["counts"].flatten(), len(words) * width
        ).reshape(-1, width)
        sums[: len(pending_word)] += pending_sums
        yield words[:-1], sums[:-1]
        pending_word, pending_sums = words[-1:], sums[-1:]
    yield pending_word, pending_sums


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
