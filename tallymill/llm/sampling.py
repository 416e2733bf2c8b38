"""Deterministic, bounded-size sampling for model fitting and result audits."""

from pyspark.sql import Column, DataFrame

# Oversample in the prefilter so that it is very unlikely to leave too few rows.
_OVERSAMPLE_FACTOR = 2
_OVERSAMPLE_ROWS = 100


def draw(df: DataFrame, sample_size: int, hash_col: Column) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows with the smallest 64-bit ``hash_col`` values.

    A plain top-k would send ``sample_size`` rows from every partition to one task. Prefiltering on
    a hash threshold leaves about twice ``sample_size`` rows in total, regardless of the partition
    count. Rows are deduplicated, so the sample may be smaller than requested if more than half of
    a large table's rows are duplicates.
    """
    expected_rows = _OVERSAMPLE_FACTOR * sample_size + _OVERSAMPLE_ROWS
    threshold = (2**64 - 1) * expected_rows // max(df.count(), expected_rows) - 2**63
    return (
        df.filter(hash_col <= threshold).distinct().orderBy(hash_col).limit(sample_size)
    )
