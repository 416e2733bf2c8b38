"""Reader for JSON files that each contain one top-level array of documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_arrays(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read each file's top-level JSON array as one row per document.

    Each file is parsed by one task. A malformed file fails the job instead of yielding a null row.
    """
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
