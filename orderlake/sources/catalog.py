"""Register Parquet directories as tables and queries as views in the Spark catalog.

All tables are external: registering one copies no data, and dropping one does not delete its files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from orderlake.errors import OrderlakeError
from orderlake.functions.quoting import identifier, string_literal
from orderlake.sources import files


def column_list(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{identifier(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def location(spark: SparkSession, path: str) -> str:
    return f"LOCATION {string_literal(files.qualified(spark, path))}"


@dataclass(frozen=True)
class Database:
    """A catalog database, created lazily at `path` when its first object is registered."""

    spark: SparkSession
    name: str
    path: str

    def qualified(self, table: str) -> str:
        """Return the qualified table name for use with `spark.table` and SQL."""
        return identifier(self.name, table)

    def holds(self, table: str) -> bool:
        """Return whether the table exists. Raise if it is not external, since dropping it could delete data."""
        name = self.qualified(table)
        if not self.spark.catalog.tableExists(name):
            return False
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise OrderlakeError(
                f"{name} exists and is not an external table, so it is not replaced"
            )
        return True

    def register_folder(self, table: str, path: str, schema: StructType) -> None:
        """Register an external table at `path`. If it exists with the same schema, update its location atomically."""
        name = self.qualified(table)
        columns_ddl = column_list(schema)
        if self.holds(table):
            if column_list(self.spark.table(name).schema) == columns_ddl:
                self.spark.sql(f"ALTER TABLE {name} SET {location(self.spark, path)}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.create()
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet"
            f" OPTIONS (recursiveFileLookup 'true') {location(self.spark, path)}"
        )

    def refresh(self, table: str) -> None:
        """Refresh the table's cached metadata and file listing, if the table exists."""
        if self.spark.catalog.tableExists(self.qualified(table)):
            self.spark.catalog.refreshTable(self.qualified(table))

    def register_view(self, view: str, query: str) -> DataFrame:
        """Create or atomically redefine a view, and return it as a DataFrame."""
        name = self.qualified(view)
        if (
            self.spark.catalog.tableExists(name)
            and self.spark.catalog.getTable(name).tableType == "VIEW"
        ):
            self.spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            if self.holds(view):
                self.spark.sql(f"DROP TABLE {name}")
            self.create()
            self.spark.sql(f"CREATE VIEW {name} AS {query}")
        return self.spark.table(name)

    def register_function(self, function: str, definition: str) -> None:
        """Create or replace a SQL function. `definition` is the DDL that follows the function name."""
        self.create()
        self.spark.sql(
            f"CREATE OR REPLACE FUNCTION {self.qualified(function)} {definition}"
        )

    @contextmanager
    def draft_table(self) -> Iterator[str]:
        """Yield a unique qualified name for a staging table, and drop the table on exit."""
        self.create()
        staging_table = self.qualified(files.unique_name("draft"))
        try:
            yield staging_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")

    def create(self) -> None:
        if not self.spark.catalog.databaseExists(self.name):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {identifier(self.name)} {location(self.spark, self.path)}"
            )
