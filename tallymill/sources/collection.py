"""A Parquet collection of nested documents, with an optional unique key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.folders import append_output, read_or_empty
from tallymill.sources.scratch import materialize


@dataclass(frozen=True)
class Collection:
    """A document collection with a DDL ``schema``, created at ``path`` on the first insert.

    Storage is append-only, so documents are immutable. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str | None = None

    def documents(self) -> DataFrame:
        """Return the stored documents."""
        return self._read("documents", self.schema)

    def rejected(self) -> DataFrame:
        """Return the rejected documents; ``copies`` counts identical rejects within each insert."""
        return self._read("rejected", f"{self.schema}, copies bigint")

    def insert(self, documents_df: DataFrame) -> None:
        """Append documents. If ``key`` is set, keep one per new key and reject the rest."""
        existing_df = self.documents()
        documents_df = documents_df.select(*existing_df.columns)
        if self.key:
            deduplicated_df = documents_df.groupBy(self.key).agg(
                F.min(F.struct("*")).alias("document")
            )
            new_df = deduplicated_df.join(
                existing_df.select(self.key), self.key, "left_anti"
            )
            accepted_df = materialize(
                new_df.dropna(subset=self.key).select("document.*"), "admitted"
            )
            append_output(
                _subtract_accepted(documents_df, accepted_df), f"{self.path}/rejected"
            )
            documents_df = accepted_df
        append_output(documents_df, f"{self.path}/documents")

    def _read(self, subdir: str, schema: str) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return read_or_empty(
            self.spark, lambda: reader.parquet(f"{self.path}/{subdir}"), schema
        )


def _subtract_accepted(incoming_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Subtract accepted rows using signed counts, avoiding a join on a potentially skewed key."""
    signed_df = incoming_df.withColumn("copies", F.lit(1)).union(
        accepted_df.withColumn("copies", F.lit(-1))
    )
    net_counts_df = signed_df.groupBy(*incoming_df.columns).agg(
        F.sum("copies").alias("copies")
    )
    return net_counts_df.filter(F.col("copies") > 0)
