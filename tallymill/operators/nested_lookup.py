"""Joins that nest matching child rows in an array column on the parent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import number_rows
from tallymill.sources.scratch import materialize


def nest_matches(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    output_col: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Collect each parent's matching ``children`` into the array ``output_col``, empty if none.

    Elements are sorted by ``order_by`` and then by their remaining fields, nulls first. Orphan rows
    are dropped and duplicates are collapsed into counts before any array is built. All of a parent's
    children must still fit in one row; use :func:`nest_pages` if they might not.
    """
    fields = children.columns
    sort_cols = _total_order(fields, order_by)
    child_counts = children.groupBy(*fields).agg(
        F.count("*").cast("int").alias("_copies")
    )
    matched_children = lookup_join(
        child_counts, parents.select(on).distinct(), on, "left_semi"
    )
    entries = F.sort_array(F.collect_list(F.struct(*sort_cols, "_copies")))
    repeated_entries = F.transform(
        entries,
        lambda entry: F.array_repeat(
            F.struct(*(entry[field].alias(field) for field in fields)), entry["_copies"]
        ),
    )
    child_arrays = matched_children.groupBy(on).agg(
        F.flatten(repeated_entries).alias(output_col)
    )
    joined = lookup_join(parents, child_arrays, on, "left")
    return joined.select(
        *parents.columns, F.coalesce(output_col, F.array()).alias(output_col)
    )


def nest_pages(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    output_col: str,
    page_size: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Nest like :func:`nest_matches`, with one row per ``page`` of up to ``page_size`` children.

    No task has to hold all of a parent's children, so this handles arbitrarily skewed keys.
    """
    fields = children.columns
    matched_children = lookup_join(
        children, parents.select(on).distinct(), on, "left_semi"
    )
    numbered = number_rows(
        matched_children, "_number", _total_order(fields, [on, *order_by])
    )
    group_offsets = numbered.groupBy(on).agg(F.min("_number").alias("_first"))
    page = F.floor((F.col("_number") - F.col("_first")) / page_size) + 1
    entries = F.sort_array(
        F.collect_list(F.struct("_number", F.struct(*fields).alias("child")))
    )
    by_page = lookup_join(numbered, group_offsets, on).groupBy(on, page.alias("page"))
    pages = materialize(by_page.agg(entries["child"].alias(output_col)), "pages")
    unmatched_parents = lookup_join(parents, group_offsets, on, "left_anti")
    empty_page = {
        "page": F.lit(1),
        output_col: F.array().cast(pages.schema[output_col].dataType),
    }
    result = lookup_join(pages, parents, on).unionByName(
        unmatched_parents.withColumns(empty_page)
    )
    return result.select(*parents.columns, "page", output_col)


def _total_order(fields: Sequence[str], order_by: Sequence[str]) -> list[str]:
    return [*order_by, *(field for field in fields if field not in order_by)]
