"""A blocked Bloom filter stored as a table of 64-bit words.

All bits for a value fall in one word, so building takes one aggregation and probing takes one
equi-join. The filter never has to fit on a single machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs, quote
from vigilake.operators.joins import skew_safe_join

# Together these give a false positive rate of about 0.1%.
BITS_PER_VALUE = 24
_NUM_HASHES = 6


def bloom_filter_word_count(
    distinct_count: int, bits_per_value: int = BITS_PER_VALUE
) -> int:
    """Return the number of 64-bit words needed for about ``distinct_count`` values."""
    return distinct_count * bits_per_value // 64 + 1


def build_bloom_filter(
    df: DataFrame,
    column: str,
    bits_per_value: int = BITS_PER_VALUE,
    words: int | None = None,
) -> DataFrame:
    """Build a Bloom filter on ``column`` as rows of ``word_no``, ``bits`` and ``words`` (its size).

    If ``words`` is not given, it is estimated with an extra scan of the column.
    """
    values = df.where(f"{quote(column)} IS NOT NULL")
    if words is None:
        (distinct_count,) = values.selectExpr(
            f"approx_count_distinct({quote(column)})"
        ).first()
        words = bloom_filter_word_count(distinct_count, bits_per_value)
    return values.groupBy(*exprs(f"{_word_index(column, words)} AS word_no")).agg(
        *exprs(f"bit_or({_bit_mask(column)}) AS bits", f"{words}L AS words")
    )


def screen(df: DataFrame, column: str, bloom: DataFrame) -> DataFrame:
    """Keep the rows whose value passes the Bloom filter, including any false positives."""
    first_word = bloom.first()
    word_index = _word_index(column, first_word.words if first_word else 1)
    probes = df.where(f"{quote(column)} IS NOT NULL").selectExpr(
        "*", f"{word_index} AS _word_no"
    )
    bitset = bloom.selectExpr("word_no AS _word_no", "bits AS _bits")
    return (
        skew_safe_join(probes, bitset, ["_word_no"])
        .where(f"({_bit_mask(column)} & ~_bits) = 0")
        .drop("_word_no", "_bits")
    )


def split_by_bloom_filter(
    df: DataFrame, column: str, bloom: DataFrame, words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, without a shuffle.

    The filter must be small enough to broadcast. ``words`` is the size it was built with.
    """
    word_index = _word_index(column, words)
    bitset = bloom.selectExpr("word_no AS _word_no", "bits AS _bits")
    probes = df.join(F.broadcast(bitset), F.expr(f"{word_index} = _word_no"), "left")
    passes = F.expr(f"({_bit_mask(column)} & ~coalesce(_bits, 0L)) = 0")
    return probes.where(passes).drop(*bitset.columns), probes.where(~passes).drop(
        *bitset.columns
    )


def _word_index(column: str, words: int) -> str:
    return f"pmod(xxhash64({quote(column)}), {words}L)"


def _bit_mask(column: str) -> str:
    digest = f"xxhash64({quote(column)}, 'bits')"
    bits = (
        f"shiftleft(1L, int(shiftright({digest}, {6 * n}) & 63))"
        for n in range(_NUM_HASHES)
    )
    return f"({' | '.join(bits)})"
