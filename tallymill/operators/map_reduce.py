"""MapReduce with user-defined mappers and reducers, using Spark for the shuffle and sort.

Reducers stream each key's values from the sorted partition, so no group is held in memory.
A combiner pre-aggregates each key's values before the shuffle. Provide one whenever a key can be
hot, since all of a key's remaining values go to a single reducer.

Keys and values can be any Spark type except maps. Structs and arrays are passed as tuples.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice, starmap
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallymill.operators.python_rows import map_partitions

Mapper = Callable[..., Iterable[tuple[Any, Any]]]
Reducer = Callable[[Any, Iterator[Any]], Iterable[tuple]]
Combiner = Callable[[Any, list[Any]], Iterable[Any]]

_PAIRS_PER_COMBINE = 500_000


@dataclass(frozen=True)
class Step:
    """A single MapReduce step.

    ``mapper`` takes a record's columns and yields key-value pairs with the DDL schema ``pairs``.
    ``reducer`` takes a key and its values and yields rows with the DDL schema ``results``.
    ``combiner`` takes a key and a subset of its values and yields partial aggregates to replace them.
    """

    mapper: Mapper
    pairs: str
    reducer: Reducer
    results: str
    combiner: Combiner | None = None


def run_steps(df: DataFrame, *steps: Step) -> DataFrame:
    """Run ``steps`` in order, feeding each step's output into the next."""
    for step in steps:
        pairs = map_records(df, step.mapper, step.pairs, step.combiner)
        df = reduce_groups(pairs, step.reducer, step.results)
    return df


def map_records(
    df: DataFrame,
    mapper: Mapper,
    pair_schema: StructType | str,
    combiner: Combiner | None = None,
) -> DataFrame:
    """Apply ``mapper`` to each row of ``df`` and return the resulting key-value pairs."""

    def map_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        mapped = chain.from_iterable(starmap(mapper, rows))
        return _combine(mapped, combiner) if combiner else mapped

    return map_partitions(df, map_partition, pair_schema)


def reduce_groups(
    pairs: DataFrame,
    reducer: Reducer,
    output_schema: StructType | str,
    combiner: Combiner | None = None,
) -> DataFrame:
    """Call ``reducer`` once per key, including null, in the two-column DataFrame ``pairs``."""
    key_col, _ = pairs.columns
    if combiner:
        pairs = map_partitions(
            pairs, lambda rows: _combine(rows, combiner), pairs.schema
        )

    def reduce_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_value = itemgetter(1)
        for group_key, group in groupby(rows, itemgetter(0)):
            yield from reducer(group_key, map(get_value, group))

    grouped = pairs.repartition(key_col).sortWithinPartitions(key_col)
    return map_partitions(grouped, reduce_partition, output_schema)


def _combine(pairs: Iterator[tuple], combiner: Combiner) -> Iterator[tuple]:
    while True:
        groups = defaultdict(list)
        for key, value in islice(pairs, _PAIRS_PER_COMBINE):
            groups[key].append(value)
        if not groups:
            return
        for key, values in groups.items():
            for value in combiner(key, values) if len(values) > 1 else values:
                yield key, value
