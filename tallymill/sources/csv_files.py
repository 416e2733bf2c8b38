"""CSV layouts that preserve line breaks, quotes, backslashes and leading/trailing whitespace."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.sources.folders import replace_output

# Multiline CSV files are not splittable, so each must be small enough for a single task.
_RECORDS_PER_FILE = 500_000
# Spark reads "" as null by default. Setting nullValue to an unused sentinel prevents that.
_UNUSED_NULL_MARKER = "\uffffnull\uffff"


@dataclass(frozen=True)
class CsvLayout:
    """Format options for reading and writing UTF-8 CSV files. Timestamps are in UTC.

    Empty strings are read as null unless ``keep_empty_text`` is set.
    """

    separator: str = ","
    header: bool = True
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSS"
    keep_empty_text: bool = False

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Read a file, directory or glob, applying ``schema`` by position, not by header name."""
        return spark.read.schema(schema).options(**self.read_options()).csv(path)

    def read_fields(
        self, spark: SparkSession, path: str, max_columns: int = 64
    ) -> DataFrame:
        """Return each record's source ``file``, ``fields``, file ``header`` and ``is_header`` flag.

        Files may have different columns. A record wider than ``max_columns`` raises an error.
        """
        column_names = [f"_{i}" for i in range(max_columns + 1)]
        reader = spark.read.schema(", ".join(f"{name} string" for name in column_names))
        records_df = reader.options(**self.read_options() | {"header": False}).csv(path)
        column_limit_error = F.raise_error(
            f"A CSV file has more than {max_columns} columns"
        )
        fields = F.when(
            F.isnull(column_names[-1]), F.array(*column_names[:-1])
        ).otherwise(column_limit_error)
        numbered_df = records_df.select(
            F.col("_metadata.file_path").alias("file"),
            fields.alias("fields"),
            F.monotonically_increasing_id().alias("place"),
        )
        # Files are not splittable, so a per-file window gives a task no more data than the scan.
        file_window = Window.partitionBy("file").orderBy("place")
        return numbered_df.select(
            "file",
            "fields",
            F.first("fields").over(file_window).alias("header"),
            (F.row_number().over(file_window) == 1).alias("is_header"),
        )

    def write(self, df: DataFrame, path: str, files: int | None = None) -> None:
        """Write ``df`` as CSV, overwriting the directory at ``path``.

        ``files`` sets the number of part files, for small results that another tool reads whole.
        """
        options = self.write_options() | ({"maxRecordsPerFile": 0} if files else {})
        replace_output(df.repartition(files) if files else df, path, "csv", **options)

    def write_options(self) -> dict[str, str | bool | int]:
        """Return the Spark CSV writer options for this layout."""
        return self._shared_options() | {
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "maxRecordsPerFile": _RECORDS_PER_FILE,
        }

    def read_options(self) -> dict[str, str | bool]:
        """Return the Spark CSV reader options (batch or streaming) for this layout."""
        options = self._shared_options() | {"multiLine": True}
        if not self.header:
            # Auto-detection uses the first line break, which may be in a value in headerless files.
            options["lineSep"] = "\n"
        if self.keep_empty_text:
            options["nullValue"] = _UNUSED_NULL_MARKER
        return options

    def _shared_options(self) -> dict[str, str | bool]:
        return {
            "sep": self.separator,
            "header": self.header,
            "escape": '"',
            # This defaults to NUL, which would strip NUL characters from some values.
            "charToEscapeQuoteEscaping": '"',
            "timestampFormat": self.timestamp_format,
            "timeZone": "UTC",
        }
