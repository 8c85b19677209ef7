"""Manage the warehouse namespaces (raw, bronze, silver, gold) in the Spark catalog.

Defining a table takes several statements, and readers must never see an incomplete table. Each
version is therefore built as `<table>__<label>` and exposed through a view with the public name,
which is switched to the new version atomically.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from tallyhouse.schemas import build_schema
from tallyhouse.sources.files import escape_glob, qualify_path
from tallyhouse.sources.partitioning import PERIOD_COLUMN, Partitioning
from tallyhouse.sources.versioned import COMPRESSION, VersionedTable


@dataclass(frozen=True)
class Warehouse:
    """Tables and views named `layer.table`, with their data under `root/layer/table`.

    `prefix` is prepended to each namespace so that several warehouses can share a catalog: with
    "test_", `gold.fact_transactions` is published as `test_gold.fact_transactions`.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    def catalog_name(self, name: str) -> str:
        """Return the prefixed catalog identifier of a table or view."""
        return f"{self.prefix}{name}"

    def path(self, name: str) -> str:
        """Return the storage path of a layer or table."""
        return f"{self.root}/{name.replace('.', '/')}"

    def has(self, name: str) -> bool:
        """Return whether a table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.catalog_name(name))

    def table(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.catalog_name(name))

    def versioned(
        self, name: str, partitioning: Partitioning | None = None
    ) -> VersionedTable:
        """Return the underlying table, for jobs that update it in place and then `publish` it."""
        return VersionedTable(self.spark, self.path(name), partitioning)

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create a permanent view, or replace its definition atomically."""
        if self.has(name):
            self.spark.sql(f"ALTER VIEW {self.catalog_name(name)} AS {query}")
        else:
            self.spark.sql(f"CREATE VIEW {self._in_namespace(name)} AS {query}")
        return self.table(name)

    def pin(self, name: str, df: DataFrame) -> str:
        """Snapshot `df` for a view and return a SQL reference unaffected by later writes."""
        table = self.versioned(name)
        table.replace(df)
        ((_, folder),) = table.folders()
        return f"parquet.`{escape_glob(qualify_path(self.spark, folder)).replace('`', '``')}`"

    def replace_table(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Overwrite a table. Readers see the previous version until the write completes."""
        table = self.versioned(name, partitioning)
        table.replace(df)
        return self.publish(name, table)

    def replace_managed_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the schema and data of a managed table."""
        with self._new_version(name) as target:
            # Create the table before inserting so an interrupted load leaves no orphaned files.
            self.spark.catalog.createTable(
                target, source="parquet", schema=df.schema, compression=COMPRESSION
            )
            df.write.insertInto(target)
        return self.table(name)

    def publish(self, name: str, table: VersionedTable) -> DataFrame:
        """Publish the current version of `table` to the catalog as `name`."""
        folders = table.folders()
        if len({period for period, _ in folders}) < len(folders):
            raise ValueError(
                f"{table.path} has several folders per period; compact it first"
            )
        schema = table.schema()
        label = hashlib.sha256(repr((folders, schema)).encode()).hexdigest()[:16]
        if self._shows(name, label):
            self._drop_other_versions(name, label)
            return self.table(name)
        with self._new_version(name, label) as target:
            if table.partitioning:
                self._create(
                    target,
                    table.path,
                    build_schema(schema, **{PERIOD_COLUMN: DateType()}),
                    PERIOD_COLUMN,
                )
                self._add_partitions(target, table.path, folders)
            else:
                self._create(target, folders[0][1], schema)
        return self.table(name)

    def register(
        self,
        name: str,
        path: str,
        schema: StructType,
        partition_column: str | None = None,
    ) -> DataFrame:
        """Register the Parquet data at `path` as an external table, without copying it."""
        with self._new_version(name) as target:
            self._create(target, path, schema, partition_column)
            if partition_column:
                self.spark.catalog.recoverPartitions(target)
        return self.table(name)

    def _shows(self, name: str, label: str) -> bool:
        if not self.has(name):
            return False
        (definition,) = self.spark.sql(
            f"SHOW CREATE TABLE {self.catalog_name(name)}"
        ).collect()[0]
        return f"__{label}" in definition

    @contextmanager
    def _new_version(self, name: str, label: str | None = None) -> Iterator[str]:
        """Yield a versioned table name to populate, then switch the view `name` to that table."""
        label = label or uuid.uuid4().hex[:16]
        target = f"{self._in_namespace(name)}__{label}"
        self.spark.sql(f"DROP TABLE IF EXISTS {target}")
        yield target
        self.replace_view(name, f"SELECT * FROM {target}")
        self._drop_other_versions(name, label)

    def _drop_other_versions(self, name: str, label: str) -> None:
        namespace, table = self.catalog_name(name).split(".")
        for entry in self.spark.sql(
            f"SHOW TABLES IN {namespace} LIKE '{table}__*'"
        ).collect():
            if re.fullmatch(f"{table}__(?!{label})[0-9a-f]{{16}}", entry.tableName):
                self.spark.sql(f"DROP TABLE IF EXISTS {namespace}.{entry.tableName}")

    def _create(
        self,
        target: str,
        path: str,
        schema: StructType,
        partition_column: str | None = None,
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE {target} ({schema.toNullable().toDDL()}) USING parquet"
            f" {partition_clause} LOCATION {self._location(path)}"
        )

    def _add_partitions(
        self, target: str, path: str, folders: list[tuple[date | None, str]]
    ) -> None:
        root = qualify_path(self.spark, path)
        partitions = " ".join(
            f"PARTITION ({PERIOD_COLUMN} = {f'DATE {str(period)!r}' if period else 'NULL'})"
            f" LOCATION {_sql_string_literal(root + folder.removeprefix(path))}"
            for period, folder in folders
        )
        if partitions:
            self.spark.sql(f"ALTER TABLE {target} ADD {partitions}")

    def _in_namespace(self, name: str) -> str:
        """Create the layer's namespace if needed and return the table's catalog identifier."""
        layer, _ = name.split(".")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.catalog_name(layer)}"
            f" LOCATION {self._location(self.path(layer))}"
        )
        return self.catalog_name(name)

    def _location(self, path: str) -> str:
        """Return the fully qualified path as a SQL literal.

        The catalog would resolve a relative path against its own location.
        """
        return _sql_string_literal(qualify_path(self.spark, path))


def _sql_string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
