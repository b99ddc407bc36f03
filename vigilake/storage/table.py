"""A versioned Parquet table with atomic commits and no table-format connector.

Spark cannot overwrite files that it is reading. Every write therefore goes to a new folder and
then commits a small JSON manifest that lists the folders in the new table version::

    <table>/data/write=<id>/part-*.parquet
    <table>/_versions/<number>.json

A failed job leaves the previous version current, and readers never see a partial write. A table
supports one writer at a time. Files are never deleted here; see :meth:`Table.unused_folders`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    TableNotFoundError,
)
from vigilake.functions.sqltext import quote
from vigilake.operators.keyed import (
    conform_to_schema,
    merge_schemas,
    semi_join_by_digest,
    semi_join,
    bloom_anti_join,
    anti_join,
)
from vigilake.operators.layout import (
    MAX_OPEN_WRITERS,
    range_partition,
    rebalance,
    range_partition_and_sort,
    estimate_sort_task_count,
    estimate_task_count,
)
from vigilake.session import session_settings
from vigilake.storage import files
from vigilake.storage.scratch import materialize, scratch_scope

Transform = Callable[[DataFrame], DataFrame]

_FOLDER_EXPR = "regexp_replace(_metadata.file_path, '/[^/]*$', '') AS _folder"
_KEY_RANGES = 256
# Spark auto-broadcasts keys up to about this size on disk, which avoids shuffling the table.
_FEW_KEY_BYTES = 8 << 20
# By default a task sorts all its rows by partition before writing. With concurrent writers it
# buffers one small row group per partition instead, and sorts only if it exceeds the writer limit.
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_WRITERS),
    "parquet.block.size": str(16 << 20),
}


class CommitMarker(NamedTuple):
    """A source and its load position, such as a stream and its batch ID.

    The marker is committed atomically with its rows. A write is skipped if the table has already
    reached its marker, which makes replays idempotent.
    """

    source: str
    position: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Version 0 is the state before the first write."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    paths: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    positions: Mapping[str, int] = field(default_factory=dict)

    def position(self, source: str) -> int:
        return self.positions.get(source, -1)

    def has_reached(self, mark: CommitMarker | None) -> bool:
        return mark is not None and self.position(mark.source) >= mark.position


class Table:
    """A versioned table stored at the relative path ``name`` under ``root``.

    Upserts and deletes rewrite only the folders that contain affected rows. A table of at most
    ``small_bytes`` is fully rewritten, which is cheaper than scanning for matches first. An upsert
    that has to rewrite a large load splits it into key ranges of ``range_bytes`` or 1/256 of the
    table, whichever is larger, so that later upserts of nearby keys leave most of it untouched.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        small_bytes: int = 128 << 20,
        range_bytes: int = 128 << 20,
    ):
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(
                f"a table name must be a path inside the root, not {name!r}"
            )
        self.spark = spark
        self.name = name
        self.path = files.qualify_path(spark, f"{root}/{name}")
        self._small_bytes = small_bytes
        self._range_bytes = range_bytes
        self._newest = TableVersion()

    def version(self) -> TableVersion:
        """Return the latest version, using an exponential search over the manifests."""
        number, stride = self._newest.number, 1
        while stride:
            if files.exists(self.spark, self._version_path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number != self._newest.number:
            self._newest = self._load(number)
        return self._newest

    def exists(self) -> bool:
        return self.version().number > 0

    def next_mark(self, source: str) -> CommitMarker:
        """Return the marker that follows the last one committed for ``source``."""
        return CommitMarker(source, self.version().position(source) + 1)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        current = self._existing()
        return self._open(current, current.paths)

    def size(self) -> int:
        """Return the on-disk size of the current version in bytes."""
        return self._size_of(self.version().paths)

    def start_from(self, path: str, schema: StructType, copy: bool = False) -> Table:
        """Initialize the table from the Parquet data at ``path``, unless it already exists.

        The source data is never modified. Without ``copy`` it must stay in place while the table
        references it; skipping the copy saves a write when a merge follows anyway.
        """
        if self.exists():
            return self
        path = files.qualify_path(self.spark, path)
        df = self.spark.read.schema(schema).parquet(files.verbatim(path))
        # Hive-style partition values would be lost when the data is read along with other folders.
        if copy or files.last_modified(self.spark, f"{files.verbatim(path)}/*=*"):
            self.overwrite(conform_to_schema(df, schema))
        else:
            self._publish(TableVersion(schema=schema), [path], None)
        return self

    def append(
        self,
        df: DataFrame,
        merge_schema: bool = True,
        mark: CommitMarker | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows and return them for reuse. New columns are null in existing rows.

        If the table does not exist, it is created and partitioned by ``partition_by``.
        """
        current = self.version()
        if current.has_reached(mark):
            return df
        if not current.number:
            current = replace(current, partition_by=list(partition_by))
        current, df = self._fit(current, df, merge_schema)
        with session_settings(
            df.sparkSession, _UNSORTED_WRITE_SETTINGS if current.partition_by else {}
        ):
            new_path = self._write(current, df)
        self._publish(current, [*current.paths, new_path], mark)
        return self._open(current, [new_path])

    def overwrite(
        self,
        df: DataFrame,
        overwrite_schema: bool = False,
        partition_by: Sequence[str] = (),
        mark: CommitMarker | None = None,
    ) -> None:
        """Replace all rows. Changing columns or types requires ``overwrite_schema``."""
        current = self.version()
        if current.has_reached(mark):
            return
        if current.number and not overwrite_schema:
            schema_diff = _column_signatures(df.schema) ^ _column_signatures(
                current.schema
            )
            if schema_diff:
                raise SchemaMismatchError(
                    f"overwriting {self.name} changes {sorted(schema_diff)}; pass overwrite_schema=True"
                )
            df = conform_to_schema(df, current.schema)
        current = replace(current, schema=df.schema, partition_by=list(partition_by))
        self._publish(current, [self._write(current, df)], mark)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        null_safe: bool = False,
        merge_schema: bool = False,
        mark: CommitMarker | None = None,
    ) -> None:
        """Replace rows with matching keys and insert the rest. ``df`` must be deduplicated.

        The incoming rows are written first and their keys read back, so they are computed once
        and Spark knows their actual size when it chooses a join strategy.
        """
        current = self.version()
        if current.has_reached(mark):
            return
        current, df = self._fit(current, df, merge_schema)
        new_path = self._write(current, df)
        incoming = self._open(current, [new_path])
        key_bytes = self._size_of([new_path]) * len(keys) // len(current.schema)
        if key_bytes > _FEW_KEY_BYTES and not self._is_small(current):
            paths = self._rewrite_without_many_keys(current, incoming, keys, null_safe)
        else:
            paths = self._rewrite(
                current,
                search=lambda rows: _collect_folders(
                    semi_join(rows, incoming, keys, null_safe)
                ),
                other_rows=lambda rows: anti_join(rows, incoming, keys, null_safe),
                sort_by=list(map(quote, keys)),
            )
        self._publish(current, [*paths, new_path], mark)

    def delete(self, condition: str, mark: CommitMarker | None = None) -> None:
        """Delete the rows for which the SQL ``condition`` is true."""
        current = self._existing()
        if current.has_reached(mark):
            return
        paths = self._rewrite(
            current,
            search=lambda rows: _collect_folders(rows.where(condition)),
            other_rows=lambda rows: rows.where(f"({condition}) IS NOT TRUE"),
        )
        self._publish(current, paths, mark)

    def compact(
        self, sort_by: Sequence[str] = (), key_ranges: int | None = None
    ) -> None:
        """Compact the small files left by frequent writes into evenly sized files.

        Sorting an unpartitioned table by its key also splits it into ``key_ranges`` folders (by
        default up to 256, based on size), so that a merge of nearby keys rewrites only a few.
        """
        current = self._existing()
        partition_cols = current.partition_by
        if not sort_by:
            self.overwrite(
                rebalance(self.read(), by=partition_cols), partition_by=partition_cols
            )
        elif partition_cols:
            sorted_df = range_partition_and_sort(
                self.read(), [*partition_cols, *sort_by]
            )
            self.overwrite(sorted_df, partition_by=partition_cols)
        else:
            num_ranges = key_ranges or min(
                estimate_task_count(self.spark, self.size()), _KEY_RANGES
            )
            new_paths = self._write_ranges(
                self.read(), sort_by, num_ranges, self.size()
            )
            self._publish(current, new_paths, None)

    def clear(self) -> None:
        """Delete all rows, but keep the committed position of each source."""
        self._publish(self._existing(), [], None)

    def truncate(self, schema: StructType) -> None:
        """Reset to an empty table with the given schema, creating it if needed."""
        self._publish(replace(self.version(), schema=schema, positions={}), [], None)

    def roll_back(self, mark: CommitMarker) -> None:
        """Roll back appends committed with ``mark`` or a later marker from the same source.

        A job that updates several tables commits its main table last. If interrupted before then,
        it rolls the others back to the main table's next marker and retries the step.
        """
        current = version = self.version()
        appended_paths = set()
        while version.has_reached(mark):
            previous = self._load(version.number - 1)
            if previous.position(mark.source) != version.position(mark.source):
                appended_paths |= set(version.paths) - set(previous.paths)
            version = previous
        if version is current:
            return
        if not appended_paths <= set(current.paths):
            raise ConcurrentWriteError(
                f"{self.path} was rewritten while a load was unfinished"
            )
        retained = [path for path in current.paths if path not in appended_paths]
        self._publish(
            current, retained, CommitMarker(mark.source, version.position(mark.source))
        )

    def unused_folders(self) -> list[str]:
        """List data folders that the current version does not reference, for manual cleanup."""
        data_dir = f"{self.path}/data"
        if not files.exists(self.spark, data_dir):
            return []
        used = {part for path in self._existing().paths for part in path.split("/")}
        return [
            f"{data_dir}/{name}"
            for name in files.list_children(self.spark, data_dir)
            if name not in used
        ]

    def _existing(self) -> TableVersion:
        current = self.version()
        if not current.number:
            raise TableNotFoundError(f"there is no table at {self.path}")
        return current

    def _fit(
        self, current: TableVersion, df: DataFrame, merge_schema: bool
    ) -> tuple[TableVersion, DataFrame]:
        if merge_schema or not current.number:
            current = replace(current, schema=merge_schemas(current.schema, df.schema))
        return current, conform_to_schema(df, current.schema, fill_missing=merge_schema)

    def _open(self, version: TableVersion, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return conform_to_schema(
                self.spark.range(0).select().limit(0), version.schema, True
            )
        reader = self.spark.read.schema(version.schema)
        if not version.partition_by:
            return reader.parquet(*map(files.verbatim, paths))
        df = reader.option("basePath", f"{self.path}/data").parquet(
            *map(files.verbatim, paths)
        )
        return df.selectExpr(*map(quote, version.schema.names))

    def _size_of(self, paths: Sequence[str]) -> int:
        return sum(files.size(self.spark, path) for path in paths)

    def _is_small(self, version: TableVersion) -> bool:
        cumulative_sizes = accumulate(
            files.size(self.spark, path) for path in version.paths
        )
        return all(total <= self._small_bytes for total in cumulative_sizes)

    @scratch_scope()
    def _rewrite_without_many_keys(
        self,
        version: TableVersion,
        incoming: DataFrame,
        keys: Sequence[str],
        null_safe: bool,
    ) -> list[str]:
        """Remove rows matching a large key set, prefiltering by hash to join only candidates."""
        existing = self._open(version, version.paths).selectExpr("*", _FOLDER_EXPR)
        matches = semi_join_by_digest(existing, incoming, keys, null_safe)
        matched_digests = materialize(matches.select("_folder", "_digest").distinct())
        summary = matched_digests.selectExpr(
            "collect_set(_folder)", "approx_count_distinct(_digest)"
        )
        folders, num_digests = summary.first()
        return self._rewrite(
            version,
            search=lambda rows: set(map(files.plain_path, folders)),
            other_rows=lambda rows: bloom_anti_join(
                rows, incoming, matched_digests, num_digests, keys, null_safe
            ),
            sort_by=list(map(quote, keys)),
        )

    def _rewrite(
        self,
        version: TableVersion,
        search: Callable[[DataFrame], set[str]],
        other_rows: Transform,
        sort_by: Sequence[str] = (),
    ) -> list[str]:
        """Rewrite the folders ``search`` finds, keeping ``other_rows``; return all table paths."""
        if not version.paths:
            return []
        existing = self._open(version, version.paths)
        if self._is_small(version):
            return [self._write(version, other_rows(existing))]

        affected = search(existing.selectExpr("*", _FOLDER_EXPR))
        affected_prefixes = {
            path for folder in affected for path in _iter_path_prefixes(folder)
        }
        retained, to_rewrite = [], []
        for path in version.paths:
            if not path.startswith(f"{self.path}/"):
                (to_rewrite if affected else retained).append(path)
            elif path not in affected_prefixes:
                retained.append(path)
            elif path in affected:
                to_rewrite.append(path)
            else:
                subfolders = _collect_folders(
                    self._open(version, [path]).selectExpr(_FOLDER_EXPR)
                )
                retained += sorted(subfolders - affected)
                to_rewrite += sorted(subfolders & affected)
        if not to_rewrite:
            return retained
        df = self._open(version, to_rewrite)
        if version.partition_by:
            return [*retained, self._write(version, other_rows(df))]
        size = self._size_of(to_rewrite)
        num_ranges = size // max(
            self._range_bytes, self._size_of(version.paths) // _KEY_RANGES
        )
        if sort_by and num_ranges >= 2 * len(to_rewrite):
            return [
                *retained,
                *self._write_ranges(other_rows(df), sort_by, num_ranges, size),
            ]
        tagged = df.selectExpr("*", _FOLDER_EXPR).withColumn(
            "_folder", F.xxhash64("_folder")
        )
        with session_settings(self.spark, _UNSORTED_WRITE_SETTINGS):
            return [*retained, *self._write_apart(other_rows(tagged))]

    def _write_ranges(
        self, df: DataFrame, sort_by: Sequence[str], num_ranges: int, size_bytes: int
    ) -> list[str]:
        """Range-partition about ``size_bytes`` of data into ``num_ranges`` evenly sized folders."""
        num_tasks = max(estimate_sort_task_count(self.spark, size_bytes), num_ranges)
        folder_expr = (
            f"bigint(spark_partition_id()) * {num_ranges} DIV {num_tasks} AS _folder"
        )
        partitioned = range_partition(df, sort_by, num_tasks).selectExpr(
            "*", folder_expr
        )
        return self._write_apart(partitioned.sortWithinPartitions("_folder", *sort_by))

    def _write_apart(self, df: DataFrame) -> list[str]:
        """Write ``df`` partitioned by ``_folder`` and return the path of each partition."""
        parent = self._write(TableVersion(partition_by=["_folder"]), df)
        entries = files.list_children(self.spark, parent)
        return [f"{parent}/{name}" for name, is_folder in entries.items() if is_folder]

    def _write(self, version: TableVersion, df: DataFrame) -> str:
        folder = f"{self.path}/data/write=w{uuid.uuid4().hex}"
        df.write.partitionBy(*version.partition_by).parquet(folder)
        return folder

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _load(self, number: int) -> TableVersion:
        if not number:
            return TableVersion()
        manifest = json.loads(files.read_text(self.spark, self._version_path(number)))
        paths = [
            f"{self.path}/{p}" if p.startswith("data/") else p
            for p in manifest.pop("paths")
        ]
        return TableVersion(
            schema=StructType.fromJson(manifest.pop("schema")), paths=paths, **manifest
        )

    def _publish(
        self, base: TableVersion, paths: Sequence[str], mark: CommitMarker | None
    ) -> None:
        positions = {**base.positions, **dict([mark] if mark else [])}
        version = replace(
            base, number=base.number + 1, paths=list(paths), positions=positions
        )
        # Store the table's own folders as relative paths so that it can be moved or copied.
        relative_paths = [path.removeprefix(f"{self.path}/") for path in paths]
        manifest = {
            **vars(version),
            "schema": version.schema.jsonValue(),
            "paths": relative_paths,
        }
        try:
            files.write_text_atomic(
                self.spark, self._version_path(version.number), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job"
            ) from error
        self._newest = version


def _collect_folders(df: DataFrame) -> set[str]:
    return {
        files.plain_path(folder)
        for (folder,) in df.select("_folder").distinct().collect()
    }


def _column_signatures(schema: StructType) -> set[str]:
    return {
        f"{column.name.lower()} {column.dataType.simpleString()}" for column in schema
    }


def _iter_path_prefixes(path: str) -> Iterator[str]:
    return accumulate(path.split("/"), lambda prefix, part: f"{prefix}/{part}")
