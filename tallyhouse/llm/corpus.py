"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from tallyhouse.llm.sieve import Sieve
from tallyhouse.sources.lookups import BROADCAST_LIMIT_SETTING, materialize_with_size

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Tasks that process text have little spare memory, so cap broadcasts below the session limit.
MAX_BROADCAST_BYTES = 16 * 2**20


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as the right side of a join, broadcasting it if its measured size is small.

    Otherwise the join uses a shuffle, and because this side is materialized, Spark can split skewed
    partitions.
    """
    return _broadcast_if_small(*materialize_with_size(df, label))


def materialize_lookup_or_none(df: DataFrame, label: str) -> DataFrame | None:
    """Like `materialize_lookup`, but return None if `df` is empty so callers can skip the join."""
    lookup_df, num_bytes = materialize_with_size(df, label)
    return _broadcast_if_small(lookup_df, num_bytes) if num_bytes else None


def _broadcast_if_small(df: DataFrame, num_bytes: int) -> DataFrame:
    return broadcast(df) if _can_broadcast(df, num_bytes) else df


def _can_broadcast(df: DataFrame, num_bytes: int) -> bool:
    session_limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(MAX_BROADCAST_BYTES)
    )
    return num_bytes <= min(int(session_limit), MAX_BROADCAST_BYTES)


def join_with_prefilter(
    df: DataFrame, other: DataFrame, key: str, how: str, label: str
) -> DataFrame:
    """Join a large `df` to `other`, which matches only some of its rows, with minimal shuffling.

    If `other` is small, it is broadcast. Otherwise only a `Sieve` of its keys is broadcast, and
    only rows passing that filter are shuffled. With too many keys for a `Sieve`, all rows are
    shuffled. `how` is inner, left, left_semi or left_anti. The column order of `df` is preserved.
    """
    lookup_df, num_bytes = materialize_with_size(other, label)

    def join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, df[key] == lookup_df[key], how).drop(lookup_df[key])

    if _can_broadcast(lookup_df, num_bytes):
        return join_on_key(df, broadcast(lookup_df))
    key_filter = Sieve.of(lookup_df, key)
    if key_filter is None:
        return join_on_key(df, lookup_df)
    result = join_on_key(key_filter.passed(df), lookup_df)
    if how in ("left", "left_anti"):
        return result.unionByName(key_filter.held_back(df), allowMissingColumns=True)
    return result


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key: str, label: str
) -> DataFrame:
    """Return a superset of the rows whose `key` is in `keys`, without a shuffle.

    The false positive rate grows with the number of keys.
    """
    lookup_df, num_bytes = materialize_with_size(keys.select(key), label)
    if _can_broadcast(lookup_df, num_bytes):
        return df.join(broadcast(lookup_df), key, "left_semi")
    key_filter = Sieve.of(lookup_df, key)
    return df if key_filter is None else key_filter.passed(df)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null id, keeping the row with the greatest `content_col`.

    Only the id column is scanned to find duplicates, and only duplicate rows are ranked.
    """
    df = df.filter(col(key).isNotNull())
    counts = df.groupBy(key).agg(count("*").alias("rows"))
    duplicate_ids = materialize_lookup_or_none(
        counts.filter("rows > 1").select(key), "repeated_ids"
    )
    if duplicate_ids is None:
        return df
    packed = df.select(key, struct("*").alias("row"))
    order = col("row")[content_col].desc_nulls_last(), to_json("row")
    rank = row_number().over(Window.partitionBy(key).orderBy(*order))
    deduped = (
        packed.join(duplicate_ids, key, "left_semi")
        .withColumn("rank", rank)
        .filter("rank = 1")
    )
    return (
        packed.join(duplicate_ids, key, "left_anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is not in `ids`, with their columns unchanged."""
    return join_with_prefilter(
        docs, ids.select("doc_id"), "doc_id", "left_anti", "dropped"
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent half-open (doc_id, start, end) spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_start = when(col("start") <= prev_max_end, 0).otherwise(1)
    numbered = spans.withColumn("opens", is_start).withColumn(
        "span", F.sum("opens").over(window)
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return numbered.groupBy("doc_id", "span").agg(*bounds).drop("span")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's (start, end) spans as the sorted array `spans`; null if it has none."""
    span_array = sort_array(collect_list(struct("start", "end"))).alias("spans")
    return join_with_prefilter(
        docs, spans.groupBy("doc_id").agg(span_array), "doc_id", "left", "spans"
    )
