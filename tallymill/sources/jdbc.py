"""Parallel JDBC reads and writes for tables in an external SQL database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructType

from tallymill.operators.constraints import Constraints, set_aside_violations
from tallymill.session import is_local
from tallymill.sources.records import from_records

# Spark config prefix for the database connection: url, user, password, driver or any JDBC option.
SETTINGS_PREFIX = "spark.tallymill.database."
_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class SqlDatabase:
    """Connection settings. ``properties`` holds JDBC options such as ``user`` and ``password``.

    ``connections`` limits how many tasks access a table concurrently, regardless of cluster size.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def embedded(cls, name: str) -> "SqlDatabase":
        """Return an in-memory Derby database. It is process-local, so it needs a local master."""
        return cls(f"jdbc:derby:memory:{name};create=true")

    @classmethod
    def from_settings(cls, spark: SparkSession, embedded_name: str) -> "SqlDatabase":
        """Build from the session config, falling back to embedded Derby in local mode only."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if url := settings.pop("url", None):
            return cls(url, settings)
        if not is_local(spark):
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        return cls.embedded(embedded_name)

    def append_checked(
        self, table: str, df: DataFrame, constraints: Constraints, quarantine_path: str
    ) -> int:
        """Append rows that satisfy ``constraints`` to an existing table and return their count.

        Invalid rows go to ``quarantine_path``. The table's schema and existing rows are preserved,
        so duplicates inserted by a retried task cannot be rolled back. They raise ``RuntimeError``,
        as does any concurrent change to the row count.
        """
        spark = df.sparkSession
        valid_df = set_aside_violations(df, constraints, quarantine_path)
        initial_count = self.count_rows(spark, table)
        expected_count = valid_df.count()
        self.append(table, valid_df)
        if (
            added_count := self.count_rows(spark, table) - initial_count
        ) != expected_count:
            raise RuntimeError(
                f"Table {table} should have gained {expected_count} rows, not {added_count}"
            )
        return added_count

    def replace(self, table: str, df: DataFrame, constraints: Constraints) -> int:
        """Overwrite ``table`` with ``df`` and return the row count.

        If an executor is lost just after a task commits, the retried task inserts duplicates.
        The row count is therefore verified in the database, and the load is retried on a mismatch.
        """
        spark = df.sparkSession
        expected_count = df.count()
        for _ in range(_LOAD_ATTEMPTS):
            self.recreate(spark, table, df.schema, constraints)
            self.append(table, df)
            if (actual_count := self.count_rows(spark, table)) == expected_count:
                return actual_count
        raise RuntimeError(
            f"Table {table} should hold {expected_count} rows but holds {actual_count}"
        )

    def recreate(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        constraints: Constraints,
    ) -> None:
        """Drop ``table`` if it exists and recreate it empty, with the declared VARCHAR lengths."""
        lengths = dict(constraints.max_length)
        if self.url.startswith("jdbc:derby:"):
            # Derby counts UTF-16 code units, up to two per character. Spark also binds null strings
            # as CLOBs, which Derby rejects for VARCHAR, so nullable columns stay unbounded.
            lengths = {
                name: 2 * lengths[name]
                for name in constraints.not_null
                if name in lengths
            }
        writer = from_records(spark, [], schema).write
        if lengths:
            types = ", ".join(
                f"`{name}` varchar({length})" for name, length in lengths.items()
            )
            writer = writer.option("createTableColumnTypes", types)
        writer.jdbc(self.url, table, "overwrite", dict(self.properties))

    def append(self, table: str, df: DataFrame) -> None:
        """Batch-insert ``df`` by column name, with one transaction per connection."""
        repartitioned_df = df.repartition(self.connections)
        repartitioned_df.write.option("batchsize", self.batch_size).jdbc(
            self.url, table, "append", dict(self.properties)
        )

    def read_table(
        self, spark: SparkSession, table: str, partition_expr: str = ""
    ) -> DataFrame:
        """Read any table in parallel, with filters pushed down to the database.

        Rows are partitioned by ``partition_expr``, an integer expression in the database's SQL
        dialect, modulo the number of connections. The default sums each row's integer values and
        string lengths; if those have low cardinality, pass a database-native hash of a key.
        """
        reader = spark.read.option("fetchsize", self.batch_size)
        properties = dict(self.properties)
        if not partition_expr:
            quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
                self.url
            ).quoteIdentifier
            terms = [
                f"LENGTH({quote(column.name)})" if is_string else quote(column.name)
                for column in reader.jdbc(self.url, table, properties=properties).schema
                if (is_string := isinstance(column.dataType, StringType))
                or isinstance(column.dataType, IntegralType)
            ]
            partition_expr = " + ".join(map(self._remainder, terms)) or "0"
        predicates = [
            f"{self._remainder(partition_expr)} = {i}" for i in range(self.connections)
        ]
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def read_query(self, spark: SparkSession, query: str) -> DataFrame:
        """Run ``query`` in the database over a single connection. Intended for small results."""
        reader = spark.read.format("jdbc").options(**self.properties)
        return reader.options(
            url=self.url, query=query, fetchsize=self.batch_size
        ).load()

    def count_rows(self, spark: SparkSession, table: str) -> int:
        """Return the row count of ``table``, computed in the database."""
        return int(
            self.read_query(spark, f"SELECT COUNT(*) AS n FROM {table}").first()[0]
        )

    def _remainder(self, expr: str) -> str:
        return f"ABS(MOD(COALESCE({expr}, 0), {self.connections}))"
