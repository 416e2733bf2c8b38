"""Typed Parquet tables in the session's catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.folders import (
    SUCCESS_MARKER,
    isolated_staging_options,
    resolve_path,
)
from tallymill.sources.records import from_records
from tallymill.sources.scratch import new_scratch_folder, unique_name, register_cleanup


class Database:
    """A catalog database, created if missing. Each table is stored in a directory named after it.

    Tables are registered with an explicit location, so a job can be rerun against the existing
    files even if the catalog metadata is lost.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
        if location:
            statement += " LOCATION :location"
        spark.sql(statement, {"name": name, "location": location})
        self.location = spark.catalog.getDatabase(name).locationUri

    @classmethod
    def in_scratch(cls, spark: SparkSession, prefix: str) -> "Database":
        """Create an empty temporary database in the shared scratch space."""
        database = cls(spark, unique_name(prefix), new_scratch_folder(spark, prefix))
        drop_statement = "DROP DATABASE IDENTIFIER(:name) CASCADE"
        register_cleanup(lambda: spark.sql(drop_statement, {"name": database.name}))
        return database

    def qualified(self, table: str) -> str:
        """Return the database-qualified name of ``table``."""
        return f"{self.name}.{table}"

    def read(self, table: str) -> DataFrame:
        """Read the current contents of ``table``."""
        return self.spark.table(self.qualified(table))

    def create(self, table: str, schema: str) -> None:
        """Create ``table`` with the DDL ``schema`` if it does not exist."""
        location = f"{self.location}/{table}"
        file_system, table_path = resolve_path(self.spark, location)
        file_system.mkdirs(table_path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema})"
            " USING parquet LOCATION :location",
            {"name": self.qualified(table), "location": location},
        )

    def drop(self, *tables: str) -> None:
        """Drop ``tables`` if they exist, and delete the data that jobs wrote to them."""
        for table in tables:
            file_system, marker_path = resolve_path(
                self.spark, f"{self.location}/{table}/{SUCCESS_MARKER}"
            )
            if file_system.exists(marker_path):
                self.rebuild(
                    table,
                    "dropped boolean",
                    from_records(self.spark, [], "dropped boolean"),
                )
            self._unregister(table)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to ``table``, matching columns by position."""
        # Inserts only pass write options through when issued as SQL.
        options = ", ".join(
            f"'{key}' = '{value}'" for key, value in isolated_staging_options().items()
        )
        self.spark.sql(
            f"INSERT INTO IDENTIFIER(:name) WITH ({options}) SELECT * FROM {{rows}}",
            {"name": self.qualified(table)},
            rows=df,
        )

    def append_by_name(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to ``table``, matching columns by name; missing columns are set to null."""
        empty_df = self.read(table).limit(0)
        self.append(table, empty_df.unionByName(df, allowMissingColumns=True))

    def append_records(
        self, table: str, columns: Sequence[str], records: Sequence[Sequence]
    ) -> None:
        """Append literal ``records`` whose values follow the order of ``columns``."""
        schema = self.read(table).select(*columns).schema
        self.append_by_name(table, from_records(self.spark, records, schema))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``, matching columns by position."""
        df.write.insertInto(self.qualified(table), overwrite=True)

    def rebuild(self, table: str, schema: str, df: DataFrame) -> None:
        """Drop and recreate ``table`` with the DDL ``schema``, then load ``df`` into it."""
        self._unregister(table)
        self.create(table, schema)
        self.overwrite(table, df)

    def describe(self) -> dict[str, list[tuple[str, str]]]:
        """Return the column names and types of every table in the database."""
        table_rows = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        tables = sorted(row.tableName for row in table_rows if not row.isTemporary)
        return {table: self.read(table).dtypes for table in tables}

    def _unregister(self, table: str) -> None:
        self.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": self.qualified(table)}
        )


def register_temp_view(df: DataFrame, prefix: str) -> str:
    """Register ``df`` as a session-scoped temporary view and return its unique name."""
    name = unique_name(prefix)
    df.createTempView(name)
    return name
