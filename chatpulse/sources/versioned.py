"""Versioned Parquet tables with atomic updates and no table-format dependency.

Each write stores whole partitions in a new directory, ``data/write_id=<id>/<partition>=<value>``,
then publishes a small commit file listing the current directories and the loads applied so far.
Readers see the previous snapshot until the commit, so an interrupted job cannot corrupt the table,
and replayed loads are skipped. Concurrent writers are not supported.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatpulse.scratch import checkpoint_with_metrics
from chatpulse.session import get_shuffle_partitions
from chatpulse.sources.filesystem import SharedPath

_BUCKET = "bucket"


@dataclass(frozen=True)
class LoadId:
    """Idempotency key for a load. Numbers must increase within a name, such as a stream's."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class _Commit:
    partition_by: str
    bucket_by: list[str]
    buckets: int
    version: int = 0
    schema: dict | None = None
    write_by_partition: dict[str, str] = field(default_factory=dict)
    last_loads: dict[str, int] = field(default_factory=dict)

    def covers(self, load_id: LoadId | None) -> bool:
        return load_id is not None and load_id.number <= self.last_loads.get(
            load_id.name, -1
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add the derived bucket column if the table is partitioned by bucket."""
        if self.partition_by != _BUCKET:
            return df
        # Spark shuffles use the same hash, so rows grouped by the keys are already bucketed.
        bucket = (
            F.pmod(F.hash(*self.bucket_by), self.buckets)
            if self.bucket_by
            else F.lit(0)
        )
        return df.withColumn(_BUCKET, bucket)

    def folder_names(self, values: Collection) -> set[str]:
        return {f"{self.partition_by}={value}" for value in values}


class VersionedTable:
    """A table partitioned by a column or hash-bucketed by key. The first write fixes the layout.

    ``partition_by`` names a non-null column of dates, integers or path-safe strings. ``bucket_by``
    names key columns, hashed into as many buckets as the session has shuffle partitions. With
    neither, the table has a single partition.

    After ``keep_versions`` commits, an instance expires its own old commits and superseded data,
    which bounds the file count of a long-running stream. Files from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        bucket_by: Sequence[str] = (),
        keep_versions: int = 100,
    ):
        if partition_by and bucket_by:
            raise ValueError("Choose either partition_by or bucket_by")
        self._spark = spark
        self._path = path.rstrip("/")
        self._empty = _Commit(
            partition_by or _BUCKET, list(bucket_by), get_shuffle_partitions(spark)
        )
        self._keep_versions = keep_versions
        self._own_commits: deque[tuple[_Commit, str]] = deque()
        self._own_old_writes: set[str] = set()

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._head().version

    def last_loads(self) -> dict[str, int]:
        """Return the last applied load number for each load name."""
        return self._head().last_loads

    def partitions(self) -> list[str]:
        """Return the partition values as strings."""
        return [name.partition("=")[2] for name in self._head().write_by_partition]

    def has_applied(self, load_id: LoadId) -> bool:
        return self._head().covers(load_id)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        head = self._head()
        partition_dirs = (
            head.write_by_partition
            if partitions is None
            else head.folder_names(partitions)
        )
        return self._scan(head, partition_dirs)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows in ``df`` map to."""
        head = self._head()
        partition_values = (
            head.place(df).agg(F.collect_set(head.partition_by)).first()[0]
        )
        return self._scan(head, head.folder_names(partition_values))

    def replace_partitions(
        self, df: DataFrame, load_id: LoadId | None = None, dropped: Collection = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``dropped``."""
        head = self._head()
        if not head.covers(load_id):
            self._write(head, df, load_id, retire=head.folder_names(dropped))

    def replace_all(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        head = self._head()
        if not head.covers(load_id):
            self._write(head, df, load_id, retire=head.write_by_partition)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: LoadId | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing rows, changes)``.

        ``changes`` must already be valid table rows, as they are written as-is to an empty table.
        """
        head = self._head()
        if head.covers(load_id):
            return
        if not head.write_by_partition:
            self._write(head, changes, load_id, retire=())
            return
        source_df, metrics = checkpoint_with_metrics(
            head.place(changes), values=F.collect_set(head.partition_by)
        )
        affected_dirs = head.folder_names(metrics["values"])
        merged_df = merge_fn(
            self._scan(head, affected_dirs), source_df.select(*changes.columns)
        )
        self._write(head, merged_df, load_id, retire=affected_dirs)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], load_id: LoadId | None = None
    ) -> None:
        """Insert ``changes``, replacing existing rows that have the same non-null keys."""

        def upsert_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return source_df.unionByName(
                target_df.join(source_df, list(keys), "left_anti")
            )

        self.merge(changes, upsert_rows, load_id)

    def accumulate(
        self, counts: DataFrame, keys: Sequence[str], load_id: LoadId | None = None
    ) -> None:
        """Add ``counts`` (one row per key) to the existing totals, inserting rows for new keys."""
        sum_exprs = [
            F.sum(name).alias(name) for name in counts.columns if name not in keys
        ]

        def sum_counts(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return source_df.unionByName(target_df).groupBy(*keys).agg(*sum_exprs)

        self.merge(counts, sum_counts, load_id)

    def _head(self) -> _Commit:
        names = SharedPath(self._spark, f"{self._path}/commits").child_names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        if not versions:
            return self._empty
        return _Commit(**json.loads(self._commit_file(max(versions)).read_bytes()))

    def _scan(self, head: _Commit, partition_dirs: Collection[str]) -> DataFrame:
        if head.schema is None:
            raise FileNotFoundError(f"No table has been written to {self._path}")
        schema = StructType.fromJson(head.schema)
        paths = [
            f"{self._write_folder(write_id)}/{partition}"
            for partition, write_id in head.write_by_partition.items()
            if partition in partition_dirs
        ]
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._path}/data"
        )
        return reader.parquet(*paths).select(*schema.names)

    def _write(
        self,
        head: _Commit,
        df: DataFrame,
        load_id: LoadId | None,
        retire: Collection[str],
    ) -> None:
        write_id = f"v{head.version + 1}-{uuid.uuid4().hex}"
        path = self._write_folder(write_id)
        head.place(df).write.partitionBy(head.partition_by).parquet(path)

        written_dirs = [
            name for name in SharedPath(self._spark, path).child_names() if "=" in name
        ]
        retained_writes = {
            name: old_id
            for name, old_id in head.write_by_partition.items()
            if name not in retire
        }
        commit = replace(
            head,
            version=head.version + 1,
            schema=df.schema.jsonValue(),
            write_by_partition=retained_writes | dict.fromkeys(written_dirs, write_id),
            last_loads=head.last_loads
            | ({load_id.name: load_id.number} if load_id else {}),
        )
        self._commit_file(commit.version).publish_bytes(
            json.dumps(asdict(commit)).encode()
        )
        self._own_commits.append((commit, write_id))
        if len(self._own_commits) > self._keep_versions:
            self._expire_oldest()

    def _expire_oldest(self) -> None:
        commit, write_id = self._own_commits.popleft()
        self._commit_file(commit.version).remove()
        self._own_old_writes.add(write_id)
        oldest_retained, _ = self._own_commits[0]
        for unreferenced_id in self._own_old_writes - set(
            oldest_retained.write_by_partition.values()
        ):
            SharedPath(self._spark, self._write_folder(unreferenced_id)).remove()
            self._own_old_writes.remove(unreferenced_id)

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._path}/commits/{version:012d}.json")

    def _write_folder(self, write_id: str) -> str:
        return f"{self._path}/data/write_id={write_id}"
