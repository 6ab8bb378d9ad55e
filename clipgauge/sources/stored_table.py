"""A partitioned Parquet table that supports in-place updates without a table format on the classpath.

Each write saves only the affected partitions to a new folder, then publishes a small commit file listing
the table's current folders. Readers see the previous version until that file appears, so an interrupted job
never exposes a partial write. The commit also records its load ID, and each earlier load has a marker, which
makes replays idempotent. Concurrent writers are not supported.
"""

import hashlib
import itertools
import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from clipgauge.sources.folders import (
    list_child_names,
    exists,
    join_path,
    make_folder,
    publish_note,
    read_text_file,
    size_in_bytes,
)
from clipgauge.sources.reuse import cached
from clipgauge.sources.tables import create_empty_df

FOLDERS_BEFORE_COMPACTION = 8


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version. Folders are relative to the table's path."""

    version: int
    load: str | None
    folders: dict[str, list[str]]
    last_written: list[str]


class StoredTable:
    """A versioned table at ``path``. ``partition`` is a low-cardinality expression: a date or a bucket number."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._empty = create_empty_df(spark, schema)
        self._partition = coalesce(lit(partition).cast("string"), lit("none"))
        self._is_partitioned = partition is not None
        commits = list_child_names(spark, join_path(path, "commits"))
        self._commit = _Commit(version=0, load=None, folders={}, last_written=[])
        if commits:
            self._commit = _Commit(
                **json.loads(
                    read_text_file(spark, join_path(path, "commits", commits[-1]))
                )
            )

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        return set(self._commit.folders)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {row[0] for row in rows.select(self._partition).distinct().collect()}

    def has_load(self, load: str | None) -> bool:
        """Return whether this load ID has already been committed."""
        return load is not None and (
            load == self._commit.load or exists(self._spark, self._marker(load))
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        folders_by_partition = self._commit.folders
        selected_partitions = sorted(
            folders_by_partition if partitions is None else set(partitions)
        )
        return self._read(
            [
                folder
                for name in selected_partitions
                for folder in folders_by_partition.get(name, [])
            ]
        )

    def last_written(self) -> DataFrame:
        """Read the rows from the most recent write, ignoring compactions."""
        return self._read(self._commit.last_written)

    def append(
        self,
        rows: DataFrame,
        load: str | None = None,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows, first compacting small folders if needed. ``fold`` optionally reduces the compacted rows."""
        if not self.has_load(load):
            self._compact(fold or (lambda df: df.hint("rebalance")))
            self.replace((), rows, load)

    def upsert(
        self,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        load: str | None = None,
    ) -> None:
        """Upsert rows. ``merge`` reduces existing and new rows to one per key. Each key must map to one partition."""
        if not self.has_load(load):
            with cached(rows):
                affected_partitions = self.partitions_of(rows)
                self.replace(
                    affected_partitions,
                    merge(self.read(affected_partitions).unionByName(rows)),
                    load,
                )

    def replace(
        self, partitions: Iterable[str], rows: DataFrame, load: str | None = None
    ) -> None:
        """Atomically drop the given partitions and add ``rows``, unless ``load`` was already committed."""
        if self.has_load(load):
            return
        removed = {
            folder
            for name in partitions
            for folder in self._commit.folders.get(name, [])
        }
        added = self._write(rows)
        self._publish(removed, added, load=load, last_written=list(added.values()))

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders. They are safe to delete once in-flight readers and writers finish."""
        active_folders = {
            folder for folders in self._commit.folders.values() for folder in folders
        }
        all_folders = (
            join_path("data", version, child)
            for version in list_child_names(self._spark, join_path(self._path, "data"))
            for child in list_child_names(
                self._spark, join_path(self._path, "data", version)
            )
        )
        return [
            join_path(self._path, folder)
            for folder in all_folders
            if folder not in active_folders
        ]

    def _compact(self, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Compact folders, merging each only with others that total at least its size to limit write amplification."""
        to_compact = []
        for folders in self._commit.folders.values():
            if len(folders) >= FOLDERS_BEFORE_COMPACTION:
                sizes = {
                    folder: size_in_bytes(self._spark, join_path(self._path, folder))
                    for folder in folders
                }
                by_size = sorted(folders, key=sizes.get)
                cum_sizes = itertools.accumulate(map(sizes.get, by_size), initial=0)
                cutoffs = [
                    i + 1
                    for i, (folder, total) in enumerate(zip(by_size, cum_sizes))
                    if sizes[folder] <= total
                ]
                to_compact += by_size[: max(cutoffs, default=0)]
        if to_compact:
            self._publish(set(to_compact), self._write(fold(self._read(to_compact))))

    def _publish(self, removed: set[str], added: dict[str, str], **changes) -> None:
        """Commit the next version, replacing the ``removed`` folders with the ``added`` ones."""
        folders = {
            name: [path for path in old if path not in removed]
            for name, old in self._commit.folders.items()
        }
        for name, folder in added.items():
            folders.setdefault(name, []).append(folder)
        folders = {name: paths for name, paths in folders.items() if paths}
        commit = replace(
            self._commit, version=self._commit.version + 1, folders=folders, **changes
        )

        if self._commit.load is not None:
            make_folder(self._spark, self._marker(self._commit.load))
        commit_json = json.dumps(asdict(commit))
        publish_note(
            self._spark,
            join_path(self._path, "commits"),
            f"{commit.version:08d}.json",
            commit_json,
        )
        self._commit = commit

    def _marker(self, load: str) -> str:
        return join_path(self._path, "loads", hashlib.sha256(load.encode()).hexdigest())

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new folder and return a mapping from partition to subfolder."""
        folder = f"data/{self._commit.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        output_df = rows.to(self._empty.schema).withColumn("part", self._partition)
        if self._is_partitioned:
            # Rebalance to avoid small files and to split large partitions across tasks.
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(join_path(self._path, folder))
        children = list_child_names(self._spark, join_path(self._path, folder))
        return {
            child.removeprefix("part="): join_path(folder, child) for child in children
        }

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._empty
        return self._spark.read.schema(self._empty.schema).parquet(
            *(join_path(self._path, name) for name in folders)
        )
