"""The point-in-time join: give each event the version of its key that was then in force."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from tallyhouse.sources.lookups import (
    as_lookup,
    broadcast_if_small,
    estimate_size_bytes,
)

# No event is ever compared with more versions than this. Up to here, the comparisons cost less
# than the further join that would avoid them.
MAX_UNBUCKETED_VERSIONS = 256

_VERSIONS_PER_BUCKET = 2
_GRID_COLUMNS = ("_grid_start", "_grid_end", "_cell_width")


def is_valid_at(instant: Column) -> Column:
    """Whether a version holds at `instant`: from `valid_from` up to, but not at, `valid_to`."""
    valid_to = col("valid_to")
    return (col("valid_from") <= instant) & (valid_to.isNull() | (instant < valid_to))


@dataclass(frozen=True)
class BucketedVersions:
    """Versions that an event can find by `keys`: the key, and then its cell in each of the `grids`.

    Grid n has a row for each long group of the first n keys. `num_bytes` measures the versions.
    """

    versions: DataFrame
    grids: list[DataFrame]
    keys: list[str]
    num_bytes: int | None


def bucket_versions(versions: DataFrame, key: str) -> BucketedVersions:
    """Cut the time lines of long histories into cells of a few versions.

    A cell that catches a burst of changes is cut again, until no group is long. Each cut takes a
    job that measures the versions, which should therefore be a stored table.
    """
    versions = versions.withColumn("_change", unix_micros("valid_from"))
    keys, grids = [key], []
    while True:
        groups = _compute_group_stats(versions, keys)
        num_bytes, num_long = groups.agg(F.sum("bytes"), count_if("is_long")).first()
        if not num_long:
            return BucketedVersions(versions.drop("_change"), grids, keys, num_bytes)
        grids.append(
            as_lookup(groups.filter("is_long").select(*keys, *_GRID_COLUMNS), "grids")
        )
        cell = f"_cell_{len(keys)}"
        versions = _explode_to_buckets(
            versions.join(grids[-1], keys, "left"), cell
        ).drop(*_GRID_COLUMNS)
        keys.append(cell)


def join_point_in_time(
    events: DataFrame, versions: DataFrame, key: str, time: str
) -> DataFrame:
    """Left-join each event to its key's version in force at the event's `time`.

    A key's versions must not overlap, so the join never adds or removes events. A key with many
    events and also many versions would make it quadratic, so it goes by key and cell. Versions that
    measure small are broadcast. Otherwise both sides are shuffled, and adaptive execution splits
    the partitions of keys with very many events.
    """
    output = [*events.columns, *(name for name in versions.columns if name != key)]
    cells = bucket_versions(versions, key)
    for depth, grid in enumerate(cells.grids, start=1):
        events = events.join(grid, cells.keys[:depth], "left")
        events = events.withColumn(
            cells.keys[depth], _bucket_index(unix_micros(time))
        ).drop(*_GRID_COLUMNS)

    versions = cells.versions.withColumnsRenamed(
        {name: f"_version_{name}" for name in cells.keys}
    )
    matches = [col(name) == col(f"_version_{name}") for name in cells.keys]
    matches.append(is_valid_at(col(time)))
    versions = broadcast_if_small(versions, cells.num_bytes)
    return events.join(versions, matches, "left").select(*output)


def _compute_group_stats(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of versions: its size, whether it is long, and the grid that would cut it up."""
    count = F.count("*")
    first = F.min("_change")
    last = F.max("_change")
    return versions.groupBy(*keys).agg(
        estimate_size_bytes(versions.drop("_change")).alias("bytes"),
        ((count > MAX_UNBUCKETED_VERSIONS) & (first < last)).alias("is_long"),
        first.alias("_grid_start"),
        last.alias("_grid_end"),
        (floor((last - first) / count * _VERSIONS_PER_BUCKET) + 1).alias("_cell_width"),
    )


def _explode_to_buckets(versions: DataFrame, cell: str) -> DataFrame:
    """Repeat each version in every cell that it reaches. It is a change only in the first."""
    first = _bucket_index(col("_change"))
    last = _bucket_index(coalesce(unix_micros("valid_to"), col("_grid_end")))
    spread = versions.withColumn(cell, explode(sequence(first, last)))
    return spread.withColumn("_change", when(col(cell) == first, col("_change")))


def _bucket_index(instant: Column) -> Column:
    """The cell of an instant. The outer ones are open-ended; without a grid or instant it is 0."""
    on_grid = least(greatest(instant, col("_grid_start")), col("_grid_end"))
    return coalesce(floor((on_grid - col("_grid_start")) / col("_cell_width")), lit(0))
