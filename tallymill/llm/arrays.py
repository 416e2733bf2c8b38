"""Array expressions that run in near-linear time, even on very long per-document arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of ``values`` with ``combine`` in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        passes = F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1)))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), items, scan_step
        )

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def find_gaps(spans: Column, length: Column) -> Column:
    """Return non-empty intervals of ``[0, length)`` not covered by sorted, disjoint ``spans``."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    return F.filter(
        F.zip_with(starts, ends, span), lambda gap: gap["start"] < gap["end"]
    )
