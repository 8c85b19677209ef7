"""Fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Force multiple tasks per stage, even for tiny tables, to exercise cross-partition logic."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_documents) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_documents}
