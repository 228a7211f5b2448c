"""A table store backed by a database in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanhouse.errors import TableNotFound
from spanhouse.layout import quoted, require_same_schema
from spanhouse.sources.store import Store
from spanhouse.spec import validate_identifier


class MetastoreStore(Store):
    """A store over an existing database, where new tables are created in ``table_format``.

    Append atomicity depends on that format. On object stores, which lack atomic directory
    renames, use this store with a transactional format instead of ``ParquetStore``.
    """

    def __init__(
        self, spark: SparkSession, database: str, table_format: str | None = None
    ):
        self.spark = spark
        self.database = database
        self.table_format = table_format

    def tables(self) -> list[str]:
        catalog_tables = self.spark.catalog.listTables(self.database)
        return sorted(
            table.name.lower() for table in catalog_tables if not table.isTemporary
        )

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise TableNotFound(f"no table {table!r} in the database {self.database}")
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def append(self, table: str, rows: DataFrame) -> None:
        validate_identifier(table)
        existing_df = self.find(table)
        if existing_df is None:
            rows.write.saveAsTable(self._qualified(table), format=self.table_format)
        else:
            require_same_schema(table, existing_df.schema, rows.schema)
            rows.write.insertInto(self._qualified(table))

    def _qualified(self, table: str) -> str:
        return f"{self.database}.{quoted(table.lower())}"
