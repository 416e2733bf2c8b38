"""Equi-joins between a large, possibly skewed fact table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.spreading import estimated_bytes, row_salt, shuffle_partitions
from tallymill.session import run_concurrently
from tallymill.sources.scratch import materialize

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_CONFIG_BROADCAST_BYTES = 8 << 20


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` without sending all of a hot key's rows to one task.

    Spark broadcasts ``lookup`` if it is under the session's threshold. It greatly overestimates the
    size of filtered or aggregated tables, so a larger ``lookup`` is materialized and measured before
    resorting to a shuffle of ``facts``. If it is still too large, the join is salted.
    """
    if not fits_broadcast(lookup):
        lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup):
        return facts.join(lookup, _names(on), how)
    return salted_join(facts, lookup, on, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def join_config_table(
    facts: DataFrame, config_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a manually maintained table that doesn't grow with the data, broadcasting it if small."""
    if estimated_bytes(config_df) <= _CONFIG_BROADCAST_BYTES:
        return facts.join(F.broadcast(config_df), _names(on), how)
    return lookup_join(facts, config_df, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys on either side into task-sized buckets.

    Matching rows on the other side are replicated once per bucket, so each pair is joined exactly
    once. All other keys are shuffled as in a regular join.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"A salted join is one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    join_keys = _names(on)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*join_keys).distinct()
    fact_hot_keys, lookup_hot_keys = run_concurrently(
        facts.sparkSession,
        lambda: _find_hot_keys(facts, join_keys, "_fact_shares"),
        lambda: _find_hot_keys(
            lookup.dropna(subset=join_keys), join_keys, "_lookup_shares"
        ),
    )

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        df = _with_salt_counts(
            _with_salt_counts(df, fact_hot_keys, join_keys), lookup_hot_keys, join_keys
        )
        salt = F.pmod(row_salt(df), F.col(f"{salt_col}_shares"))
        exploded_salts = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_salt_col}_shares") - 1)
        )
        return df.withColumn(salt_col, salt).withColumn(other_salt_col, exploded_salts)

    salt_cols = ["_fact", "_lookup"]
    salt_count_cols = ["_fact_shares", "_lookup_shares"]
    salted_lookup = (
        add_salts(lookup, "_lookup", "_fact")
        .drop(*salt_count_cols)
        .withColumn("_matched", F.lit(True))
    )
    joined = add_salts(facts, "_fact", "_lookup").join(
        salted_lookup, join_keys + salt_cols, how
    )
    if how == "left":
        # A hot lookup key always has matches, even if one of its salt buckets is empty.
        joined = joined.filter(F.col("_matched") | (F.col("_lookup_shares") == 1))
    return joined.drop(*salt_cols, *salt_count_cols, "_matched")


def _names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _find_hot_keys(
    df: DataFrame, join_keys: list[str], salt_count_col: str
) -> DataFrame:
    """Find keys larger than half an average partition, with the number of salt buckets for each.

    There are fewer hot keys than twice the partition count, so the result is safe to broadcast.
    """
    total_buckets = 2 * shuffle_partitions(df.sparkSession)
    counts = df.groupBy(F.struct(*join_keys).alias("_hot_key")).agg(
        F.count("*").alias("_rows")
    )
    fraction = F.col("_rows") / counts.agg(F.sum("_rows")).scalar()
    salt_count = F.least(F.ceil(fraction * total_buckets), "_rows").alias(
        salt_count_col
    )
    return materialize(
        counts.select("_hot_key", salt_count).filter(F.col(salt_count_col) > 1),
        "hot_keys",
    )


def _with_salt_counts(
    df: DataFrame, hot_keys: DataFrame, join_keys: list[str]
) -> DataFrame:
    _, salt_count_col = hot_keys.columns
    # Struct comparison is null-safe, so skewed null keys are salted like any other key.
    joined = df.join(
        F.broadcast(hot_keys), F.struct(*join_keys) == F.col("_hot_key"), "left"
    )
    return joined.withColumn(salt_count_col, F.coalesce(salt_count_col, F.lit(1))).drop(
        "_hot_key"
    )
