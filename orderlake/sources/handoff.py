"""Downstream access to a lake's plain Parquet directories by path, without its catalog or commit logs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderlake.sources.catalog import Database
from orderlake.sources.parquet import require_inputs, require_schema


@dataclass(frozen=True)
class FolderConsumer:
    """External tables in a consumer's own database, over directories another application periodically replaces."""

    database: Database
    folders: Mapping[str, tuple[str, StructType]]

    def bind(self) -> None:
        """Register each directory as an external table with its declared schema. This only needs to run once."""
        for name, (path, schema) in self.folders.items():
            self.database.register_folder(name, path, schema)

    def read(self, name: str) -> DataFrame:
        """Refresh and read a table. Raise if its directory is missing, empty, or fails schema validation."""
        (path, schema), spark = self.folders[name], self.database.spark
        require_inputs(spark, [path])
        require_schema(spark, path, schema)
        self.database.refresh(name)
        return spark.table(self.database.qualified(name))
