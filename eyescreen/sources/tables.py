"""Parquet result tables that support overwrite, append and upsert, and are safe to retry after a failure.

Each commit's note holds the table manifest: the ``schema`` and the data ``folders``, ordered oldest first and mapped
to the number of writes merged into each.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eyescreen.operators.joins import materialize_and_measure, semi_join_on_key
from eyescreen.operators.key_filter import might_contain_key
from eyescreen.operators.ordering import keep_last
from eyescreen.sources.commits import Commit, CommitFolder
from eyescreen.sources.filesystem import Location, escape_glob

# Merge folders once this many have the same write count. A table with n writes then has about log n folders, and no
# row is rewritten more than log n times.
_MERGE_FACTOR = 8
# Compact buckets once their deltas reach this fraction of their size, keeping the cost proportional to the writes.
_COMPACTION_THRESHOLD = 0.25
_BUCKET = "/_bucket="
# Snappy, Spark's default, only compresses repeated sequences, so it barely shrinks feature vectors.
_COMPRESSION = "zstd"


class Table:
    """A Parquet table backed by a :class:`CommitFolder`.

    A write with a streaming ``batch_id`` is skipped if that batch is already committed, so replaying a micro-batch
    after a failure is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.commits = CommitFolder(spark, path)
        self._seen: Commit | None = None
        self._manifest: dict = {"folders": {}}

    def exists(self) -> bool:
        """Return whether the table has any commits. Like every read, this refreshes the cached manifest."""
        if (latest := self.commits.latest()) != self._seen:
            self._seen, self._manifest = latest, self.commits.note(latest)
        return latest is not None

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"Nothing has been committed to {self.commits.path}."
            )
        return self._content(list(self._manifest["folders"]))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the committed contents."""
        self.exists()
        if not self._has_batch(batch_id):
            self._write(rows, {}, 1, batch_id)
        return self.read()

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self.exists()
        self._add(rows, batch_id)

    def _has_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and self._manifest.get("batch_id") == batch_id

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = (escape_glob(f"{self.commits.path}/{folder}") for folder in folders)
        return self.spark.read.schema(
            StructType.fromJson(self._manifest["schema"])
        ).parquet(*paths)

    def _content(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders)

    def _write(
        self,
        rows: DataFrame,
        retained_folders: dict[str, int],
        write_count: int,
        batch_id: int | None,
    ) -> None:
        manifest = {
            **self._manifest,
            "schema": rows.schema.jsonValue(),
            "batch_id": batch_id,
        }
        with self.commits.commit(
            full=not retained_folders, after=self._seen, note=manifest
        ) as commit:
            rows.write.parquet(commit.path, compression=_COMPRESSION)
            manifest["folders"] = {**retained_folders, commit.name: write_count}
        self._seen, self._manifest = commit, manifest

    def _add(self, rows: DataFrame, batch_id: int | None) -> None:
        if not self._has_batch(batch_id):
            self._write(rows, self._manifest["folders"], 1, batch_id)
        while True:
            candidates = dict(list(self._manifest["folders"].items())[-_MERGE_FACTOR:])
            if (
                len(candidates) < _MERGE_FACTOR
                or len(set(candidates.values())) > 1
                or 0 in candidates.values()
            ):
                return
            self._merge(candidates)

    def _merge(self, candidates: dict[str, int]) -> None:
        retained = {
            folder: count
            for folder, count in self._manifest["folders"].items()
            if folder not in candidates
        }
        self._write(
            self._content(list(candidates)),
            retained,
            sum(candidates.values()),
            self._manifest["batch_id"],
        )


class KeyedTable(Table):
    """A last-write-wins table with one row per ``key``. Null is a valid key.

    An upsert writes only changed rows, as a delta layer that is merged on read. Accumulated layers are compacted into
    ``bucket_count`` buckets by key hash; use more buckets for large tables. Upserts read only the buckets for their
    keys, compaction rewrites only changed buckets, and neither shuffles unrelated rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, bucket_count: int = 64
    ):
        super().__init__(spark, path)
        self.key = key
        self._manifest |= {"key": key, "bucket_count": bucket_count}
        self._is_mid_upsert = False

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Write ``rows``, which must have unique keys, overwriting any existing rows for those keys.

        When called after :meth:`winners`, this fails if another job has committed in between.
        """
        if not self._is_mid_upsert:
            self.exists()
        self._is_mid_upsert = False
        self._add(rows, batch_id)

    def upsert(self, rows: DataFrame, version: Column) -> None:
        """Upsert ``rows``, keeping the existing or incoming row with the highest ``version`` for each key.

        Upserts are idempotent and order-independent.
        """
        self.append(self.winners(rows, version).drop("replaced"))

    def winners(self, rows: DataFrame, version: Column) -> DataFrame:
        """Return the rows an upsert would write, with the previous row (null for inserts) in ``replaced``."""
        self.exists()
        self._is_mid_upsert = True
        incoming_df = keep_last(rows, self.key, version)
        folders = self._folders_for(rows)
        if not folders:
            return incoming_df.withColumn(
                "replaced", F.lit(None).cast(incoming_df.schema.toNullable())
            )
        matched_df = keep_last(
            semi_join_on_key(self._layers(folders), rows, self.key), self.key, "_layer"
        ).drop("_layer")
        existing_df = matched_df.select(
            F.col(self.key).alias("_key"),
            version.alias("_version"),
            F.struct("*").alias("replaced"),
        )
        return (
            incoming_df.join(
                existing_df, F.col(self.key).eqNullSafe(F.col("_key")), "left"
            )
            .filter(F.col("_version").isNull() | (version > F.col("_version")))
            .drop("_key", "_version")
        )

    def _bucket(self) -> Column:
        # Integers of different widths hash differently, so keys are hashed as strings.
        return F.pmod(
            F.xxhash64(F.col(self.key).cast("string")), self._manifest["bucket_count"]
        ).cast("string")

    def _folders_for(self, rows: DataFrame) -> list[str]:
        """Return all delta folders, plus the bucket folders for the keys in ``rows``."""
        bucket_by_folder = {
            folder: folder.partition(_BUCKET)[2] for folder in self._manifest["folders"]
        }
        affected_buckets = (
            rows.select(self._bucket()).distinct().collect()
            if any(bucket_by_folder.values())
            else []
        )
        buckets_to_read = {"", *(bucket for (bucket,) in affected_buckets)}
        return [
            folder
            for folder, bucket in bucket_by_folder.items()
            if bucket in buckets_to_read
        ]

    def _layers(self, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``, tagging each row with its ``_layer`` index. The buckets together form the base layer."""
        buckets = [folder for folder in folders if _BUCKET in folder]
        groups = filter(
            None, [buckets, *([folder] for folder in folders if _BUCKET not in folder)]
        )
        scans = (
            self._scan(group).withColumn("_layer", F.lit(index))
            for index, group in enumerate(groups)
        )
        return reduce(DataFrame.union, scans)

    def _content(self, folders: Sequence[str]) -> DataFrame:
        """Return the rows not superseded by a later layer, shuffling at most the rows for updated keys."""
        if len(folders) <= 1 or _BUCKET in folders[-1]:
            return self._scan(folders)
        rows, key = self._layers(folders), F.col(self.key)
        changed_keys = materialize_and_measure(
            rows.filter("_layer > 0")
            .groupBy(key.alias("_key"))
            .agg(F.max("_layer").alias("_top"))
        )
        is_superseded = key.eqNullSafe(F.col("_key")) & (
            F.col("_layer") < F.col("_top")
        )
        if changed_keys.is_small:
            return rows.join(
                F.broadcast(changed_keys.rows), is_superseded, "left_anti"
            ).drop("_layer")
        maybe_changed = might_contain_key(
            key, changed_keys.rows.select("_key"), changed_keys.count
        )
        current_df = rows.filter(maybe_changed).join(
            changed_keys.rows.hint("merge"), is_superseded, "left_anti"
        )
        return rows.filter(~maybe_changed).union(current_df).drop("_layer")

    def _bytes(self, folders: Iterable[str]) -> int:
        return sum(
            Location(self.spark, f"{self.commits.path}/{folder}").size()
            for folder in folders
        )

    def _merge(self, candidates: dict[str, int]) -> None:
        delta_folders = [
            folder for folder in self._manifest["folders"] if _BUCKET not in folder
        ]
        affected_folders = self._folders_for(self._scan(delta_folders))
        base_folders = [
            folder for folder in affected_folders if _BUCKET in folder
        ] or delta_folders[:1]
        if self._bytes(
            set(affected_folders) - set(base_folders)
        ) < _COMPACTION_THRESHOLD * self._bytes(base_folders):
            super()._merge(
                {
                    folder: count
                    for folder, count in candidates.items()
                    if folder not in base_folders
                }
            )
            return
        bucketed_df = (
            self._content(affected_folders)
            .withColumn("_bucket", self._bucket())
            .hint("rebalance", "_bucket")
        )
        manifest = {**self._manifest}
        is_full = len(affected_folders) == len(self._manifest["folders"])
        with self.commits.commit(
            full=is_full, after=self._seen, note=manifest
        ) as commit:
            bucketed_df.write.partitionBy("_bucket").parquet(
                commit.path, compression=_COMPRESSION
            )
            new_folders = (
                f"{commit.name}/{name}"
                for name in Location(self.spark, commit.path).names()
            )
            retained_folders = (
                folder
                for folder in manifest["folders"]
                if folder not in affected_folders
            )
            manifest["folders"] = {
                folder: 0
                for folder in (*retained_folders, *new_folders)
                if _BUCKET in folder
            }
        self._seen, self._manifest = commit, manifest
