"""A Parquet table that supports atomic overwrites, upserts and deletes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from tidyacre.operators.joins import lookup_join
from tidyacre.session import create_local_df
from tidyacre.sources.commits import CommitLog, unique_name
from tidyacre.sources.files import Files

DEFAULT_NUM_BUCKETS = 16
MAX_CHANGE_SETS = 10


class VersionedTable:
    """A merge-on-read table of base files and change sets, tracked by a commit log.

    A keyed table is hash-partitioned on the first key column into `buckets` buckets. The bucket
    count is fixed at table creation. Merges write only changed rows, lookups read only the buckets
    containing their keys, and each bucket is compacted independently once it has `max_change_sets`
    change sets. Files are immutable, so a DataFrame returned by `read` is a stable snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        buckets: int = DEFAULT_NUM_BUCKETS,
        max_change_sets: int = MAX_CHANGE_SETS,
    ) -> None:
        self._spark = spark
        self.path = path
        self._layout = {"key": list(key), "buckets": buckets}
        self._max_change_sets = max_change_sets
        self._log = CommitLog(spark, path)

    def exists(self) -> bool:
        return self._log.latest() is not None

    def last_batch(self) -> int:
        """Return the last committed micro-batch ID, or -1 if there is none."""
        return self._entry().get("batch_id", -1)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in `keys_df`.

        `keys_df` must contain distinct values of the first key column.
        """
        entry = self._log.latest()
        if entry is None:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        if keys_df is None:
            return self._read_buckets(entry, entry["base"] | entry["changes"])
        matching_buckets = (
            keys_df.select(_bucket(entry).cast("string")).distinct().collect()
        )
        return self._read_buckets(
            entry, [bucket for (bucket,) in matching_buckets], keys_df
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with `df`, which may itself be derived from this table."""
        entry = self._entry()
        base_paths = self._write(df, "base", entry)
        self._commit(
            entry, batch_id, schema=df.schema.jsonValue(), base=base_paths, changes={}
        )

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically upsert the rows in `upserts` and delete the keys in `deletes`.

        Keys must be unique within each input. If a key appears in both, the upsert takes precedence.
        """
        entry = self._entry()
        if not entry["key"]:
            raise ValueError("only a table with a key can be merged into")
        if "base" not in entry:
            self.replace(upserts, batch_id)
            return
        changes_df = upserts.withColumn("_live", lit(True))
        change_no = entry.get("merges", 0) + 1
        if deletes is not None:
            tombstones_df = deletes.select(*entry["key"], lit(False).alias("_live"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        paths = self._write(
            changes_df.withColumn("_change_no", lit(change_no)), "changes", entry
        )
        for bucket, path in paths.items():
            entry["changes"].setdefault(bucket, []).append(path)
        self._commit(entry, batch_id, merges=change_no)
        self._compact()

    def unused_folders(self) -> list[str]:
        """List folders from old versions and failed writes for a retention job to clean up.

        The table never deletes them because they may still have active readers. Call this only
        between runs, since an in-progress write is indistinguishable from an orphaned one.
        """
        entry = self._log.latest() or {"base": {}, "changes": {}}
        in_use = sum(entry["changes"].values(), list(entry["base"].values()))
        names = set(Files(self._spark).names(self.path)) - {
            name.split("/")[0] for name in in_use
        }
        return [
            f"{self.path}/{name}" for name in sorted(names) if not name.startswith("_")
        ]

    def _compact(self) -> None:
        entry = self._entry()
        to_compact = [
            b
            for b, paths in entry["changes"].items()
            if len(paths) >= self._max_change_sets
        ]
        if to_compact:
            compacted_paths = self._write(
                self._read_buckets(entry, to_compact), "base", entry
            )
            for bucket in to_compact:
                entry["base"].pop(bucket, None)
                entry["changes"].pop(bucket)
            self._commit(entry, None, base=entry["base"] | compacted_paths)

    def _read_buckets(
        self,
        entry: dict[str, Any],
        buckets: Iterable[str],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        def read_folders(folders: list[str], schema: StructType) -> DataFrame:
            if not folders:
                return create_local_df(self._spark, [], schema)
            df = self._spark.read.schema(schema).parquet(
                *(f"{self.path}/{f}" for f in folders)
            )
            return (
                df
                if keys_df is None
                else lookup_join(df, keys_df, key[:1], key[-1], "inner")
            )

        key = entry["key"]
        schema = StructType.fromJson(entry["schema"])
        base_df = read_folders(
            [entry["base"][b] for b in buckets if b in entry["base"]], schema
        )
        change_sets = [
            folder for b in buckets for folder in entry["changes"].get(b, [])
        ]
        if not change_sets:
            return base_df.select(*schema.names)
        change_schema = (
            StructType(list(schema))
            .add("_change_no", "integer")
            .add("_live", "boolean")
        )
        changes_df = read_folders(change_sets, change_schema)
        unchanged_df = base_df.join(changes_df.select(*key), key, "left_anti")
        # Each key has at most two rows per change set, so window partitions stay small.
        window = Window.partitionBy(*key).orderBy(desc("_change_no"), desc("_live"))
        latest_df = changes_df.withColumn("_age", row_number().over(window)).filter(
            "_age = 1"
        )
        return unchanged_df.select(*schema.names).union(
            latest_df.filter("_live").select(*schema.names)
        )

    def _write(self, df: DataFrame, kind: str, entry: dict[str, Any]) -> dict[str, str]:
        """Write `df` to a new folder and return the relative path of each non-empty bucket."""
        name = unique_name(kind)
        if not entry["key"]:
            df.write.parquet(f"{self.path}/{name}")
            return {"all": name}
        # Rebalance to avoid small files while still splitting buckets skewed by a hot key.
        bucketed_df = df.withColumn("_bucket", _bucket(entry)).hint(
            "rebalance", "_bucket"
        )
        bucketed_df.write.partitionBy("_bucket").parquet(f"{self.path}/{name}")
        parts = (
            part.split("=") for part in Files(self._spark).names(f"{self.path}/{name}")
        )
        return {
            part[1]: f"{name}/_bucket={part[1]}"
            for part in parts
            if part[0] == "_bucket"
        }

    def _entry(self) -> dict[str, Any]:
        return self._log.latest() or dict(self._layout)

    def _commit(self, entry: dict[str, Any], batch_id: int | None, **updates) -> None:
        self._log.append(
            entry | updates | ({} if batch_id is None else {"batch_id": batch_id})
        )


def _bucket(entry: dict[str, Any]) -> Column:
    return pmod(xxhash64(entry["key"][0]), lit(entry["buckets"]))
