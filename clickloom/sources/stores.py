"""Durable keyed tables on plain Parquet, for jobs that update their results incrementally.

Each batch writes only its changed rows to a new directory as a numbered version, then commits that
directory to the table's manifest. Committed directories are merged on read with one aggregation.
An interrupted write therefore leaves the table unchanged, and replaying a batch is idempotent.

A table supports one writer at a time. Data is never deleted: ``retired`` lists the directories that
the manifest no longer references.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce
from itertools import batched, groupby
from operator import attrgetter, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickloom.sources.files import AtomicTextFile
from clickloom.sources.tables import create_empty_df

Transform = Callable[[DataFrame], DataFrame]

# Number of same-level directories compacted into one. Keeps the directory count logarithmic.
FOLD_WIDTH = 16

# Maximum number of lookup keys to push down to the Parquet reader for page skipping.
MAX_LOOKUP_KEYS = 1_000

_INDEXED_PAGE_ROWS = 128

# For longer IN lists, Parquet only checks the list's min/max range against the page index.
_VALUES_PER_LIST = 10

_VERSION_COLUMN = "_version"


def keep_latest(*keys: str) -> Transform:
    """Return an upsert merge function that keeps the latest version's values for each key."""

    def combine(df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*keys, _VERSION_COLUMN)
        ]
        return df.groupBy(*keys).agg(
            *(F.max_by(name, _VERSION_COLUMN).alias(name) for name in value_cols)
        )

    return combine


def sum_by_key(*keys: str) -> Transform:
    """Return a merge function that sums values by key and drops keys whose sums are all 0."""

    def combine(df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*keys, _VERSION_COLUMN)
        ]
        totals_df = df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )
        return totals_df.filter(reduce(or_, (F.col(name) != 0 for name in value_cols)))

    return combine


def replace_groups(*keys: str) -> Transform:
    """Return a merge function that keeps all rows from each group's latest version.

    Intended for small groups, such as leaderboards.
    """

    def combine(df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*keys).orderBy(F.desc(_VERSION_COLUMN))
        )
        return df.withColumn("_age", version_rank).filter(F.col("_age") == 1)

    return combine


def _chunked_isin(name: str, values: set) -> Column:
    chunks = batched(sorted(values - {None}), _VALUES_PER_LIST)
    return reduce(or_, (F.col(name).isin(*chunk) for chunk in chunks), F.lit(False))


class _Part(NamedTuple):
    version: int
    folds: int
    folder: str


class VersionedTable:
    """A table stored as numbered versions, which are merged by ``combine`` or otherwise appended.

    Files are sorted by the ``index`` columns and written with small pages, so a lookup of a few
    keys reads only a few pages regardless of table size.

    If ``folds_in_background`` is set, compaction of old versions does not block writes. The first
    write after a compaction finishes commits its output to the manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Transform | None = None,
        partition_by: Sequence[str] = (),
        index: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.folds_in_background = False
        self._folding: tuple[list[_Part], Future[_Part]] | None = None
        self._combine = combine
        self._partition_by = tuple(partition_by)
        self._index = tuple(index)
        self._listing = AtomicTextFile(spark, f"{path}/_versions.json")
        self._listeners: list[Callable[[DataFrame], None]] = []

    def latest_version(self) -> int:
        """Return the highest committed version, or -1 if there is none."""
        return max((part.version for part in self._parts()), default=-1)

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` (at most one row per key) as ``version`` and return the stored rows.

        Writing the latest version again leaves the table unchanged.
        """
        latest = self.latest_version()
        if version < latest:
            raise ValueError(
                f"{self.path} is at version {latest}, past version {version}."
            )
        if version == latest:
            # A stateful stream commits its state only if the replayed batch is fully evaluated.
            df.write.format("noop").mode("append").save()
        else:
            self._fold_old_versions()
            self._swap([], self._store(df, version, folds=0))
        written_df = self.latest_rows()
        for listener in self._listeners:
            listener(written_df)
        return written_df

    def seed(self, df: DataFrame) -> None:
        """Write ``df`` as version 0 if the table has no versions yet."""
        if self.latest_version() < 0:
            self.write(0, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return self._combined(self._parts(before))

    def latest_rows(self) -> DataFrame:
        """Return the rows of the latest version, which is the whole table after ``compact``."""
        return self._combined(self._parts()[-1:])

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``keys``, which contains some or all of the key columns."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return self._sought(df, keys).join(
                keys.distinct(), keys.columns, "left_semi"
            )

        return self._combined(self._parts(before), filter_by_keys)

    def near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the ``lookup`` result, for callers that join on the keys anyway."""
        return self._combined(self._parts(), lambda df: self._sought(df, keys))

    def compact(self, transform: Transform | None = None) -> None:
        """Rewrite the whole table into one directory, applying ``transform`` if given."""
        if parts := self._parts():
            self._swap(parts, self._folded(parts, transform))

    def subscribe(self, listener: Callable[[DataFrame], None]) -> None:
        """Register ``listener`` to receive each version's rows after commit, at least once."""
        self._listeners.append(listener)

    def retired(self) -> list[str]:
        """Return unreferenced directories left by compaction or incomplete writes.

        Call this while the writer is stopped, or the result will include its in-progress directory.
        """
        active_dirs = {part.folder for part in self._parts()}
        if not active_dirs:
            return []
        all_dirs = self._listing.sibling_folders()
        return [f"{self.path}/{name}" for name in all_dirs if name not in active_dirs]

    def _parts(self, before: int | None = None) -> list[_Part]:
        parts = [_Part(**entry) for entry in json.loads(self._listing.read() or "[]")]
        return [part for part in parts if before is None or part.version < before]

    def _sought(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Apply partition pruning for ``keys``, plus page skipping if the key set is small."""
        partition_cols = [name for name in self._partition_by if name in keys.columns]
        filter_cols = partition_cols + [
            name for name in self._index if name in keys.columns
        ]
        key_rows = (
            keys.select(filter_cols).take(MAX_LOOKUP_KEYS + 1) if filter_cols else []
        )
        if len(key_rows) > MAX_LOOKUP_KEYS:
            filter_cols, key_rows = (
                partition_cols,
                partition_cols and keys.select(partition_cols).distinct().collect(),
            )
        predicates = (
            _chunked_isin(name, {row[name] for row in key_rows}) for name in filter_cols
        )
        return reduce(DataFrame.where, predicates, df)

    def _combined(
        self, parts: list[_Part], scan_filter: Transform | None = None
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        schema = StructType([*self.schema, StructField("part", StringType())])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{part.folder}" for part in parts))
        if scan_filter:
            df = scan_filter(df)
        if self._combine and len(parts) > 1:
            version = F.substring_index("part", "-", 1).cast("long")
            df = self._combine(df.withColumn(_VERSION_COLUMN, version).drop("part"))
        return df.select(*self.schema.names)

    def _store(self, df: DataFrame, version: int, folds: int) -> _Part:
        part = _Part(version, folds, f"part={version}-{uuid.uuid4().hex}")
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        if self._partition_by:
            typed_df = typed_df.hint("rebalance", *self._partition_by)
        df_writer = typed_df.write
        if self._index:
            sorted_df = typed_df.sortWithinPartitions(*self._partition_by, *self._index)
            df_writer = sorted_df.write.option(
                "parquet.page.row.count.limit", _INDEXED_PAGE_ROWS
            )
        df_writer.partitionBy(*self._partition_by).parquet(f"{self.path}/{part.folder}")
        return part

    def _swap(self, old_parts: list[_Part], new_part: _Part) -> None:
        parts = sorted({*self._parts(), new_part} - set(old_parts))
        self._listing.replace(json.dumps([part._asdict() for part in parts], indent=1))

    def _folded(self, parts: list[_Part], transform: Transform | None = None) -> _Part:
        merged_df = self._combined(parts)
        compacted_df = transform(merged_df) if transform else merged_df
        return self._store(compacted_df, parts[-1].version, parts[0].folds + 1)

    def _due_for_folding(self) -> list[_Part]:
        level_groups = (
            list(group) for _, group in groupby(self._parts(), attrgetter("folds"))
        )
        return next(
            (group[:FOLD_WIDTH] for group in level_groups if len(group) >= FOLD_WIDTH),
            [],
        )

    def _fold_old_versions(self) -> None:
        if self._folding:
            parts, compaction_future = self._folding
            if not compaction_future.done():
                return
            self._folding = None
            # Discard the result if another compaction has already replaced these parts.
            if set(parts) <= set(self._parts()):
                self._swap(parts, compaction_future.result())
        if not self.folds_in_background:
            while parts := self._due_for_folding():
                self._swap(parts, self._folded(parts))
        elif parts := self._due_for_folding():
            pool = ThreadPoolExecutor(1)
            self._folding = parts, pool.submit(self._folded, parts)
            pool.shutdown(wait=False)
