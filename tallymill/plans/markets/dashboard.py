"""Aggregations for the market dashboard panels.

Quote panels read *measures*: rows of ``quotes``, ``volume``, ``ask`` and ``bid`` by symbol, type
and flags. Measures are additive, so per-quote and pre-aggregated rows give the same results.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import measurement
from tallymill.operators.ranking import top_k, value_counts
from tallymill.plans.markets.archive import read_markets, read_quotes
from tallymill.sources.catalog import register_temp_view
from tallymill.sources.folders import replace_output
from tallymill.sources.scratch import materialize

_DIMENSIONS = ("base_symbol", "type", "flags")
_AMOUNTS = ("volume", "ask", "bid")
_PANEL_SCHEMA = "label string, sub_label string, value double, panel string"


def compute_quote_measures(quotes: DataFrame) -> DataFrame:
    """Return one row of measures per quote."""
    amounts = (measurement(name).alias(name) for name in _AMOUNTS)
    return quotes.select(*_DIMENSIONS, F.lit(1).alias("quotes"), *amounts)


def sum_measures(measures: DataFrame, *dimensions: str) -> DataFrame:
    """Sum ``measures`` grouped by ``dimensions``."""
    sums = (F.sum(name).alias(name) for name in ("quotes", *_AMOUNTS))
    return measures.groupBy(*dimensions).agg(*sums)


def indicators(measures: DataFrame) -> DataFrame:
    """Compute the KPIs: quote count, total volume, distinct flags and distinct underlyings."""
    # Pre-aggregate, because two distinct counts make Spark expand each input row into three.
    return sum_measures(measures, "base_symbol", "flags").agg(
        F.zeroifnull(F.sum("quotes")).alias("quotes"),
        F.sum("volume").alias("total_volume"),
        F.count_distinct("flags").alias("distinct_flags"),
        F.count_distinct("base_symbol").alias("distinct_symbols"),
    )


def top_symbols(measures: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` underlyings by quote count."""
    counts = measures.groupBy("base_symbol").agg(F.sum("quotes").alias("counts"))
    return top_k(counts, limit, [F.desc("counts"), F.asc_nulls_last("base_symbol")])


def volume_by_type(measures: DataFrame) -> DataFrame:
    """Return the quote count and traded volume per option type."""
    return measures.groupBy("type").agg(
        F.sum("quotes").alias("counts"), F.sum("volume").alias("total")
    )


def find_widest_spreads(measures: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` underlyings by bid-ask spread as a percentage of the bid."""
    sums = sum_measures(measures, "base_symbol").filter(
        (F.col("bid") > 0) & F.col("ask").isNotNull()
    )
    ratios = sums.select(
        "base_symbol", ((F.try_divide("ask", "bid") - 1) * 100).alias("ratio")
    )
    return top_k(ratios, limit, [F.desc("ratio"), F.asc_nulls_last("base_symbol")])


def sum_market_cap_by(
    markets: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Sum market capitalization by ``keys`` into ``output_col``, sorted descending."""
    totals = markets.groupBy(*keys).agg(
        F.sum(measurement("market_cap")).alias(output_col)
    )
    return totals.orderBy(F.desc(output_col), *keys)


def industry_volume(measures: DataFrame, markets: DataFrame) -> DataFrame:
    """Sum traded volume by industry, sorted descending. A ticker listed twice counts twice."""
    # Pre-aggregate both sides by ticker to avoid shuffling raw quotes and skewing the join key.
    listings = value_counts(
        markets, [F.col("ticker").alias("base_symbol"), "industry"], "listings"
    )
    joined = sum_measures(measures, "base_symbol").join(listings, "base_symbol")
    total = F.sum(F.col("volume") * F.col("listings")).alias("total")
    return joined.groupBy("industry").agg(total).orderBy(F.desc("total"), "industry")


def panels(quotes: DataFrame, markets: DataFrame) -> DataFrame:
    """Return all dashboard metrics as ``panel``, ``label``, ``sub_label`` and ``value``.

    The quotes are scanned once; all quote panels derive from the materialized aggregates.
    """
    measures = materialize(
        sum_measures(compute_quote_measures(quotes), *_DIMENSIONS), "measures"
    )
    kpis = indicators(measures)
    kpis = kpis.unpivot([], kpis.columns, "indicator", "figure")
    by_industry = sum_market_cap_by(markets, ["industry"], "cap")
    by_country = sum_market_cap_by(markets, ["country", "industry"], "cap")
    panel_dfs = [
        _build_panel("market_indicators", kpis, "indicator", "figure"),
        _build_panel("top_symbols", top_symbols(measures), "base_symbol", "counts"),
        _build_panel("volume_by_type", volume_by_type(measures), "type", "total"),
        _build_panel(
            "spread_ratio", find_widest_spreads(measures), "base_symbol", "ratio"
        ),
        _build_panel("industry_market_cap", by_industry, "industry", "cap"),
        _build_panel(
            "industry_volume", industry_volume(measures, markets), "industry", "total"
        ),
        _build_panel(
            "country_industry_market_cap",
            by_country,
            "country",
            "cap",
            sub_label="industry",
        ),
    ]
    return reduce(DataFrame.union, panel_dfs)


def refresh(
    spark: SparkSession, quotes_path: str, markets_path: str, output: str
) -> DataFrame:
    """Overwrite ``output`` with the metrics, partitioned by panel, and return the written rows."""
    quotes_view = register_temp_view(read_quotes(spark, quotes_path), "quotes")
    markets_view = register_temp_view(read_markets(spark, markets_path), "markets")
    metrics = panels(spark.table(quotes_view), spark.table(markets_view))
    replace_output(metrics, output, partition_by="panel")
    return spark.read.schema(_PANEL_SCHEMA).parquet(output).select(*metrics.columns)


def _build_panel(
    name: str, df: DataFrame, label: str, value: str, sub_label: str | None = None
) -> DataFrame:
    return df.select(
        F.lit(name).alias("panel"),
        F.col(label).alias("label"),
        (F.col(sub_label) if sub_label else F.lit(None))
        .cast("string")
        .alias("sub_label"),
        F.col(value).cast("double").alias("value"),
    )
