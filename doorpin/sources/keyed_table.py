"""A Parquet table with one row per key that supports atomic overwrites and upserts."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.types import StructType

from doorpin.operators.joins import lookup, top_k_per_key
from doorpin.sources import filesystem
from doorpin.sources.scratch import checkpoint
from doorpin.sources.tables import empty_table

_COMMIT_NAME_PATTERN = re.compile(r"v(\d{12})-(full|merged|changes)")
_COMMIT_MARKER = "_COMMITTED"
_REWRITE_THRESHOLD_RATIO = 0.1
_PAGE_ROWS = 1_000
_MOST_VALUES_SOUGHT = 2_000


def _parse_commit_version(commit: str) -> int:
    return int(_COMMIT_NAME_PATTERN.fullmatch(commit)[1])


class KeyedTable:
    """A single-writer table stored as a directory of versioned commits.

    A commit is either a full snapshot or a delta of changed rows, and becomes visible once its marker file exists.
    An interrupted write therefore leaves the previous version readable, and an upsert writes only the changed rows.
    After ``max_changes`` consecutive upserts, the next one compacts the deltas. The snapshot is rewritten only
    once the deltas reach 10% of its size, so small upserts avoid the cost of rewriting a large table.

    Writes with an explicit ``version``, such as a streaming batch number, are idempotent:
    writing a version that the table has already reached is a no-op.

    If ``sorted_by`` names a key column, data is sorted by that column and written in small Parquet pages, which lets
    ``read_matching`` skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str,
        max_changes: int = 16,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.max_changes = max_changes
        self.sorted_by = sorted_by

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table has no commits."""
        commits = self._commits()
        return _parse_commit_version(commits[-1]) if commits else None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._combine(self._commits(before))

    def read_matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows whose ``sorted_by`` value appears in ``keys_df``.

        Up to a few thousand values are pushed down to the Parquet scan, which then reads one page per value.
        Larger sets fall back to a semi join against the full table.
        """
        values_df = keys_df.select(self.sorted_by).distinct()
        filter_values = [
            value for (value,) in values_df.limit(_MOST_VALUES_SOUGHT + 1).collect()
        ]
        if len(filter_values) <= _MOST_VALUES_SOUGHT:
            return self.read(before).filter(col(self.sorted_by).isin(filter_values))
        return lookup(self.read(before), values_df, self.sorted_by, "left_semi")

    def differing(self, df: DataFrame, removed: str) -> DataFrame:
        """Return the rows of ``df`` that would change the table if upserted."""
        stored = self.read()
        joined = df.join(
            stored.select(*self.key, struct(*stored.columns).alias("_stored")),
            self.key,
            "left",
        )
        incoming_row = when(~col(removed), struct(*stored.columns))
        return joined.filter(~incoming_row.eqNullSafe(col("_stored"))).drop("_stored")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        version = self._next_version(self._commits(), version)
        if version is not None:
            self._commit(self._conform(df), version, "full")

    def upsert(
        self, df: DataFrame, version: int | None = None, removed: str | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows whose ``removed`` column is true delete their key.

        Empty input creates no commit unless the table is new or ``version`` is given.
        """
        commits = self._commits()
        if commits and version is None and (df := checkpoint(df)).isEmpty():
            return
        version = self._next_version(commits, version)
        if version is None:
            return
        is_removed = col(removed) if removed else lit(False)
        changes = self._conform(
            df,
            is_removed.alias("_removed"),
            lit(version).cast("bigint").alias("_version"),
        )
        if 0 < len(commits) <= self.max_changes:
            self._commit(changes, version, "changes")
        elif commits and self._bytes(
            commits[1:]
        ) < _REWRITE_THRESHOLD_RATIO * self._bytes(commits[:1]):
            self._commit(
                self._newest(self._changes(commits[1:]).union(changes)),
                version,
                "merged",
            )
        else:
            self._commit(self._apply(self._combine(commits), changes), version, "full")

    def superseded(self) -> list[str]:
        """List the commit directories that the current version no longer needs. The library never deletes them."""
        commits = self._commits()
        latest = max(commits, default="")
        return [
            f"{self.path}/{name}"
            for name in self._names()
            if name not in commits and name < latest
        ]

    def _names(self) -> list[str]:
        return [
            name
            for name in filesystem.list_child_names(self.spark, self.path)
            if _COMMIT_NAME_PATTERN.fullmatch(name)
        ]

    def _commits(self, before: int | None = None) -> list[str]:
        """List the latest snapshot and subsequent deltas, oldest first, skipping deltas superseded by compaction."""
        commits = []
        for name in reversed(self._names()):
            if before is not None and _parse_commit_version(name) >= before:
                continue
            if commits and commits[0].endswith("merged") and not name.endswith("full"):
                continue
            if filesystem.exists(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"):
                commits.insert(0, name)
                if name.endswith("full"):
                    break
        return commits

    @staticmethod
    def _next_version(commits: list[str], requested_version: int | None) -> int | None:
        next_version = _parse_commit_version(commits[-1]) + 1 if commits else 0
        if requested_version is None:
            return next_version
        return requested_version if requested_version >= next_version else None

    def _conform(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        fields = StructType.fromDDL(self.schema).fields
        return df.select(
            *(col(field.name).cast(field.dataType) for field in fields), *extra_columns
        )

    def _commit(self, df: DataFrame, version: int, kind: str) -> None:
        commit_dir = f"{self.path}/v{version:012d}-{kind}"
        writer = df.write
        if self.sorted_by:
            writer = df.orderBy(self.sorted_by, *self.key).write.option(
                "parquet.page.row.count.limit", _PAGE_ROWS
            )
        writer.mode("overwrite").parquet(commit_dir)
        filesystem.create_marker(self.spark, f"{commit_dir}/{_COMMIT_MARKER}")

    def _combine(self, commits: list[str]) -> DataFrame:
        if not commits:
            return empty_table(self.spark, self.schema)
        snapshot, *deltas = commits
        df = self.spark.read.schema(self.schema).parquet(f"{self.path}/{snapshot}")
        if not deltas:
            return df
        return self._apply(
            df,
            (
                self._newest(self._changes(deltas))
                if len(deltas) > 1
                else self._changes(deltas)
            ),
        )

    def _changes(self, commits: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _removed boolean, _version bigint"
        )
        return reader.parquet(*(f"{self.path}/{name}" for name in commits))

    def _newest(self, changes: DataFrame) -> DataFrame:
        return top_k_per_key(changes, self.key, [desc("_version")], 1, "_age").drop(
            "_age"
        )

    def _bytes(self, commits: list[str]) -> int:
        return sum(
            filesystem.total_bytes(self.spark, f"{self.path}/{name}")
            for name in commits
        )

    def _apply(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = df.join(changes, self.key, "left_anti").select(*df.columns)
        return unchanged.union(changes.filter("NOT _removed").select(*df.columns))
