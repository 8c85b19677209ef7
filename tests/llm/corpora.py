"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, create_df

# Column names the operators use internally. Test inputs include them to check for name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "rows",
        "rank",
        "size",
        "count",
        "name",
        "key",
        "hash",
        "score",
        "label",
        "spans",
    ),
    *(
        "start",
        "end",
        "step",
        "position",
        "kind",
        "block",
        "class_id",
        "kept",
        "lines",
        "a.b",
    ),
)


def table(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, with an extra column for each of `CONFLICTING_COLUMN_NAMES`."""
    schema = StructType.fromDDL(schema_ddl)
    df = create_df(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame."""
    return table(spark, "doc_id long, text string", list(texts.items()))


def with_duplicate_and_null_ids(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Return the documents plus a duplicate row, a duplicate id with null text, and null-id rows."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    extra_rows = [(doc_id, text), (doc_id, None), (None, text), (None, None)]
    return table(spark, "doc_id long, text string", [*extra_rows, *texts.items()])


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    edited_words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited_words))
        edited_words[index : index + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return edited_words


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, table_name: str
) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query over one table."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = connection.sql(query)
        assert df.columns == list(expected.columns)
        assert_same_rows(df, expected.fetchall())
