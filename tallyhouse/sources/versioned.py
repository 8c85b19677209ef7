"""Versioned Parquet tables with atomic commits and snapshot reads.

Plain Parquet has no MERGE, and overwriting a directory destroys data that a job may still be
reading. Each write therefore goes to a new directory, and a small commit file then lists the
directories in the table. A job that fails before committing leaves the previous version intact.
Unchanged partitions are carried over by reference, so a write costs only the partitions it rewrites.

A table supports one writer at a time. This module never deletes data; see `superseded_folders`.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from tallyhouse.session import tuned
from tallyhouse.sources import files
from tallyhouse.sources.partitioning import (
    PERIOD_COLUMN,
    Partitioning,
    parse_partition_period,
)

_VERSION_DIR_GLOB = "v[0-9]*"

# Tables are retained and rewritten, so storage size matters more than compression time.
COMPRESSION = "zstd"

# For a small period, opening the file costs more than writing the rows. AQE coalesces by size
# alone and would assign hundreds of such periods to a single task.
_SMALL_SHUFFLE_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}

# Each write task sorts its rows by period. Without a shuffle, the scan split size must bound task size.
_SMALL_SCAN_PARTITION_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

# Progress marker stored with a commit so that a job can resume. None keeps the previous marker.
Progress = int | str | dict | None


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table at `path` whose writes are committed atomically."""

    spark: SparkSession
    path: str
    partitioning: Partitioning | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return files.find_last_file_number(
            self.spark, f"{self.path}/_commits", _commit_file_name
        )

    def progress(self) -> Progress:
        """Return the latest commit's progress marker, which tells a restarted job where to resume."""
        return self._head()["progress"]

    def folders(self) -> list[tuple[date | None, str]]:
        """Return the period and path of each data directory in the current version."""
        return [
            (parse_partition_period(folder), f"{self.path}/{folder}")
            for folder in self._head()["folders"]
        ]

    def schema(self) -> StructType:
        """Return the schema of the current version."""
        return StructType.fromJson(self._written_head()["schema"])

    def read(self, periods: Iterable[date | None] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to `periods`. Later commits do not affect it."""
        return self.read_with_progress(periods)[0]

    def read_with_progress(
        self, periods: Iterable[date | None] | None = None
    ) -> tuple[DataFrame, Progress]:
        """Return the snapshot and progress marker of the same commit, even during a concurrent write."""
        commit = self._written_head()
        folders = commit["folders"]
        if periods is not None:
            requested_periods = set(periods)
            folders = [
                folder
                for folder in folders
                if parse_partition_period(folder) in requested_periods
            ]
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"]))
        df = reader.parquet(
            *(files.escape_glob(f"{self.path}/{folder}") for folder in folders)
        )
        return df, commit["progress"]

    def periods(self) -> set[date | None]:
        """Return the periods that contain rows."""
        return {period for period, _ in self.folders()}

    def replace(
        self,
        df: DataFrame,
        progress: Progress = None,
        cluster_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        """Overwrite the table with `df`, sorted by `cluster_by` across each partition's files.

        Set `gathered` to write without a shuffle when each task already holds only a few periods.
        """
        self._commit(self._head(), df, [], progress, cluster_by, gathered)

    def add(
        self,
        df: DataFrame,
        replacing: Iterable[date | None] = (),
        progress: Progress = None,
        gathered: bool = False,
    ) -> None:
        """Append `df` and drop the existing rows of the periods in `replacing`, in a single commit."""
        head = self._head()
        replaced_periods = set(replacing)
        retained_folders = [
            folder
            for folder in head["folders"]
            if parse_partition_period(folder) not in replaced_periods
        ]
        if retained_folders and _get_column_types(df.schema) != _get_column_types(
            self.schema()
        ):
            raise ValueError(f"the rows to add do not have the columns of {self.path}")
        if head["folders"] and head["partitioning"] != self._partitioning_record():
            raise ValueError(
                f"{self.path} is partitioned differently: {head['partitioning']}"
            )
        self._commit(head, df, retained_folders, progress, (), gathered)

    def superseded_folders(self) -> list[str]:
        """List directories the current version does not reference, for a retention job to delete."""
        head = self._head()
        version_dirs = files.list_child_names(self.spark, self.path, _VERSION_DIR_GLOB)
        finished_dirs = [
            name
            for name in version_dirs
            if int(name[1:].split("-")[0]) <= head["version"]
        ]
        written_folders = {
            folder for name in finished_dirs for folder in self._folders_in(name)
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(written_folders - set(head["folders"]))
        ]

    def _head(self) -> dict:
        version = self.version()
        if not version:
            return {"version": 0, "progress": None, "folders": []}
        path = f"{self.path}/_commits/{_commit_file_name(version)}"
        return json.loads(files.read_text(self.spark, path))

    def _record(self, commit: dict) -> None:
        path = f"{self.path}/_commits/{_commit_file_name(commit['version'])}"
        files.create_text_file_atomically(self.spark, path, json.dumps(commit))

    def _written_head(self) -> dict:
        head = self._head()
        if not head["version"]:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return head

    def _partitioning_record(self) -> dict | None:
        return asdict(self.partitioning) if self.partitioning else None

    def _commit(
        self,
        head: dict,
        df: DataFrame,
        retained_folders: list[str],
        progress: Progress,
        cluster_by: Sequence[str],
        gathered: bool,
    ) -> None:
        version = head["version"] + 1
        version_dir = f"v{version}-{uuid.uuid4().hex[:8]}"
        self._write(df, f"{self.path}/{version_dir}", cluster_by, gathered)
        commit = {
            "version": version,
            "progress": head["progress"] if progress is None else progress,
            "folders": retained_folders + self._folders_in(version_dir),
            "partitioning": self._partitioning_record(),
            "schema": df.schema.jsonValue(),
        }
        self._record(commit)

    def _write(
        self, df: DataFrame, path: str, cluster_by: Sequence[str], gathered: bool
    ) -> None:
        partition_columns = [PERIOD_COLUMN] if self.partitioning else []
        conf_overrides = {}
        if self.partitioning:
            df = df.withColumn(PERIOD_COLUMN, self.partitioning.period())
        if cluster_by:
            sort_columns = [*partition_columns, *cluster_by]
            # Use a row id as the last range key so that rows with equal keys can span partitions.
            indexed_df = df.withColumn("_place", monotonically_increasing_id())
            df = indexed_df.repartitionByRange(*sort_columns, "_place").drop("_place")
            df = df.sortWithinPartitions(*sort_columns)
        elif gathered:
            conf_overrides = (
                _SMALL_SHUFFLE_PARTITION_SETTINGS | _SMALL_SCAN_PARTITION_SETTINGS
            )
        elif self.partitioning:
            df = self.partitioning.arrange(df)
            conf_overrides = _SMALL_SHUFFLE_PARTITION_SETTINGS
        with tuned(df.sparkSession, conf_overrides):
            df.write.partitionBy(*partition_columns).parquet(
                path, compression=COMPRESSION
            )

    def _folders_in(self, version_dir: str) -> list[str]:
        if not self.partitioning:
            return [version_dir]
        partitions = files.list_child_names(
            self.spark, f"{self.path}/{version_dir}", f"{PERIOD_COLUMN}=*"
        )
        return [f"{version_dir}/{partition}" for partition in partitions]
