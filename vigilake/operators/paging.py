"""Paginate an ordered result, either one page at a time or all pages at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.operators.layout import range_partition_and_sort
from vigilake.storage.table import Table

DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 1000

# monotonically_increasing_id() puts the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def preview(df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, reading as few files as possible."""
    return df.limit(num_rows)


def paginate(
    df: DataFrame,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one page, with each row's global ``row_no`` as the first column.

    Pages are deterministic if ``df`` or ``order_by`` defines a total order. Each task buffers rows
    up to the end of the page, so use :class:`PagedResult` for deep pagination.
    """
    _require_page(page, page_size)
    offset = (page - 1) * page_size
    page_df = (
        (df.orderBy(*order_by) if order_by else df).offset(offset).limit(page_size)
    )
    row_no = f"monotonically_increasing_id() + {offset + 1} AS row_no"
    return page_df.coalesce(1).selectExpr(row_no, "*")


class PagedResult:
    """A sorted, persisted result in which any page is as cheap to fetch as the first.

    Rows are sorted into range partitions (slices) and stored with their slice ID and local index.
    A second table stores each slice's row offset. No task processes more than one slice.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, page_size: int = MAX_PAGE_SIZE
    ):
        _require_page(1, page_size)
        self._page_size = page_size
        self._rows = Table(spark, root, f"{name}/rows")
        self._slices = Table(spark, root, f"{name}/slices")

    def write(self, df: DataFrame, order_by: Sequence[Column | str]) -> None:
        """Sort and write ``df`` with all its columns, overwriting any previous result."""
        sorted_df = range_partition_and_sort(df, order_by)
        indexed_df = sorted_df.withColumn("_place", F.monotonically_increasing_id())
        self._rows.overwrite(indexed_df, overwrite_schema=True)
        counts = self._sliced().groupBy("_slice").agg(F.expr("count(*) AS _rows"))
        # This unpartitioned window processes only one row per slice.
        slice_offset = "sum(_rows) OVER (ORDER BY _slice) - _rows AS _before"
        self._slices.overwrite(counts.selectExpr("*", slice_offset))

    def all_pages(self) -> DataFrame:
        """Return all rows, with 1-based ``page`` and ``row_in_page`` as the first columns."""
        return self._numbered(self._sliced())

    def page(self, page: int) -> DataFrame:
        """Return one page's rows in order, reading only the row groups that contain them."""
        _require_page(page, self._page_size)
        start = (page - 1) * self._page_size
        end = page * self._page_size
        base_id = f"shiftleft(_slice, {_ROW_BITS})"
        first_id, last_id = (
            self._slices.read()
            .where(f"_before < {end} AND _before + _rows > {start}")
            .selectExpr(
                f"coalesce(min({base_id} + greatest({start} - _before, 0)), 0)",
                f"coalesce(max({base_id} + {end} - _before - 1), -1)",
            )
            .first()
        )
        page_df = self._sliced().where(f"_place BETWEEN {first_id} AND {last_id}")
        return self._numbered(page_df).orderBy("row_in_page")

    def _sliced(self) -> DataFrame:
        return self._rows.read().selectExpr(
            "*", f"shiftright(_place, {_ROW_BITS}) AS _slice"
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        global_index = f"(_before + _place - shiftleft(_slice, {_ROW_BITS}))"
        # Safe to broadcast: there is at most one slice per shuffle partition.
        return df.join(F.broadcast(self._slices.read()), "_slice").selectExpr(
            f"{global_index} DIV {self._page_size} + 1 AS page",
            f"int({global_index} % {self._page_size}) + 1 AS row_in_page",
            "* EXCEPT (_slice, _place, _rows, _before)",
        )


def _require_page(page: int, page_size: int) -> None:
    if page < 1:
        raise ValueError(f"pages are numbered from 1, not {page}")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"a page holds 1 to {MAX_PAGE_SIZE} rows, not {page_size}")
