"""Text column helpers and a composite document key that handles null or duplicate ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.sources.scratch import unique_name

DOC_KEY = ("doc_id", "text_hash")


def sanitized_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, or an empty string if null."""
    return F.make_valid_utf8(_text_or_empty())


def text_bytes() -> Column:
    """Return the raw bytes of the text, or empty bytes if null."""
    return _text_or_empty().cast("binary")


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns. Rows share a key only if both their id and text match."""
    return [
        F.col("doc_id").cast("long").alias(DOC_KEY[0]),
        F.xxhash64(_text_or_empty()).alias(DOC_KEY[1]),
    ]


def join_on_doc_key(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``attributes``, unique by ``DOC_KEY``, onto ``docs``."""
    join_keys = [unique_name(name) for name in DOC_KEY]
    value_cols = [name for name in attributes.columns if name not in DOC_KEY]
    keyed = attributes.withColumnsRenamed(dict(zip(DOC_KEY, join_keys)))
    conditions = [
        key_col.eqNullSafe(F.col(name))
        for key_col, name in zip(key_columns(), join_keys)
    ]
    return docs.drop(*value_cols).join(keyed, conditions, "left").drop(*join_keys)


def select_by_doc_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each row of ``keys``, which must be unique by ``DOC_KEY``.

    The window and the join use the same non-null columns, so the texts are shuffled only once.
    """
    join_keys = [unique_name(name) for name in ("no_id", *DOC_KEY)]
    row_num_col = unique_name("copy")

    def null_safe_keys(doc_id: Column, text_hash: Column) -> dict[str, Column]:
        return dict(
            zip(join_keys, [doc_id.isNull(), F.coalesce(doc_id, F.lit(0)), text_hash])
        )

    # Spark drops duplicates map-side, before the shuffle for the window.
    numbered = docs.withColumns(null_safe_keys(*key_columns())).withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
    )
    selected_keys = keys.withColumns(null_safe_keys(*map(F.col, DOC_KEY))).select(
        *join_keys
    )
    return (
        numbered.filter(F.col(row_num_col) == 1)
        .join(selected_keys, join_keys)
        .drop(*join_keys, row_num_col)
    )


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
