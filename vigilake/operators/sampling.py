"""Stratified random sampling with an exact sample size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import quote
from vigilake.operators.joins import skew_safe_join

# Identifies each row of a file scan, including duplicates, however files are split into tasks.
FILE_ROW_ID = "struct(_metadata.file_name, _metadata.row_index)"


def stratified_sample(
    df: DataFrame, stratum: str, size: int, seed: int, row_id: str = FILE_ROW_ID
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, keeping smaller strata in full.

    Adds ``stratum_rows`` and ``weight``, the number of rows each sampled row represents. Rows are
    ranked by a hash of the seed, their values and ``row_id``, and the lowest hashes are selected,
    so the sample is deterministic across reruns and task retries.
    """
    sort_key = f"xxhash64({seed}L, {row_id}, *) / pow(2, 64) + 0.5"
    counts = df.groupBy(quote(stratum)).agg(F.expr("count(*) AS stratum_rows"))
    # Prefilter before ranking. This margin leaves too few rows with probability below 1e-20.
    oversample_size = size + 10 * math.sqrt(size) + 100
    rank = f"row_number() OVER (PARTITION BY {quote(stratum)} ORDER BY _lot)"
    return (
        skew_safe_join(
            df.selectExpr("*", f"{sort_key} AS _lot"), counts, [stratum], null_safe=True
        )
        .where(f"_lot * stratum_rows <= {oversample_size}")
        .selectExpr("*", f"{rank} AS _place")
        .where(f"_place <= {size}")
        .selectExpr(
            "* EXCEPT (_lot, _place)",
            f"stratum_rows / least(stratum_rows, {size}) AS weight",
        )
    )
