"""Change log for downstream jobs: the users, hours or days a merge changed, stored as plain Parquet.

Changed keys are stored alongside their table, partitioned by the run number that changed it. They
are written after the data. If they are missing, because a job failed between the two writes or
overwrote the whole table, readers must treat everything as changed, so no change is ever missed.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from tallyhouse.sources import files
from tallyhouse.sources.versioned import VersionedTable


def record_changes(table: VersionedTable, changed_keys: DataFrame) -> None:
    """Record the keys of the rows changed by the last write to `table`."""
    changed_keys.write.parquet(_changes_path(table, table.version()))


def read_changes_since(table: VersionedTable, run_no: int) -> DataFrame | None:
    """Return the keys changed since the earlier version `run_no`, or None if the log is incomplete."""
    paths = [
        _changes_path(table, version)
        for version in range(run_no + 1, table.version() + 1)
    ]
    if paths and all(
        files.list_child_names(table.spark, path, "_SUCCESS") for path in paths
    ):
        return table.spark.read.parquet(*map(files.escape_glob, paths))
    return None


def record_days(facts: VersionedTable, days: Iterable[date | None]) -> None:
    """Record the days whose data was changed by the last write to `facts`."""
    day = explode(lit(list(days)).cast("array<date>"))
    record_changes(
        facts, facts.spark.range(1, numPartitions=1).select(day.alias("day"))
    )


def read_changed_days_since(
    facts: VersionedTable, run_no: int
) -> set[date | None] | None:
    """Collect the days from `read_changes_since`. Distinct dates are few enough to fit on the driver."""
    if run_no == facts.version():
        return set()
    days = read_changes_since(facts, run_no)
    return None if days is None else {day for (day,) in days.distinct().collect()}


def _changes_path(table: VersionedTable, run_no: int) -> str:
    return f"{table.path}/changes/run_no={run_no}"
