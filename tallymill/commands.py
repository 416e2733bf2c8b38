"""CLI commands for the Spark jobs.

Each public function defines one command. Positional parameters become arguments and keyword-only
parameters become options. If the function returns a DataFrame, the CLI displays it.
"""

import json
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from tallymill import plans
from tallymill.plans.buckets import descriptions, manifest, members, sync
from tallymill.plans.cells.bulk_load import GEOGRAPHY_LAYOUT, LineLayout, bulk_load
from tallymill.plans.cells.table import (
    open_cell_table,
    scan_cells_where,
    get_rows,
    merge_puts,
)
from tallymill.plans.corpus import word_counts
from tallymill.plans.flatfiles import jobs as flatfiles
from tallymill.plans.flatfiles.records import drop_headers
from tallymill.plans.logs import export, loads, reports, warehouse
from tallymill.plans.logs.activity import (
    activities_of,
    classify_lines,
    extract_activity,
    quarantine_dropped_lines,
)
from tallymill.plans.logs.rules import build_default_rules
from tallymill.plans.logs.warehouse import EMAIL_DOMAIN
from tallymill.plans.markets import archive, dashboard, features, models, totals
from tallymill.plans.staff import teachers, timetable
from tallymill.plans.walls import dumps, engagement
from tallymill.sources.catalog import Database, register_temp_view
from tallymill.sources.folders import require_folder
from tallymill.sources.jdbc import SqlDatabase
from tallymill.sources.scratch import materialize, write_table
from tallymill.sources.tables import (
    ACTIVITY_RULES_SCHEMA,
    CELL_PUTS_SCHEMA,
    HUB_USERS_SCHEMA,
)
from tallymill.sources.text_files import read_numbered_lines, read_whole_files
from tallymill.streaming import cells as cell_streams
from tallymill.streaming import logs as log_streams
from tallymill.streaming import markets as market_streams
from tallymill.streaming import walls as wall_streams
from tallymill.streaming.feed import Feed


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables."""
    for package in iter_modules(plans.__path__):
        module = import_module(f"{plans.__name__}.{package.name}.queries")
        query_fn = getattr(module, name, None)
        if getattr(query_fn, "__module__", None) == module.__name__:
            result = query_fn(spark, data_dir)
            return write_table(result, output) if output else result
    raise SystemExit(f"There is no query named {name!r}")


def export_logs(
    spark: SparkSession, tree: str, mask: str, output: str, quarantine: str
) -> None:
    """Export the collector's JSON logs matching a year/month/day/hour pattern to CSV."""
    export.export_raw_logs(spark, tree, mask, output, quarantine)


def ingest_logs(spark: SparkSession, root: str, mask: str, output: str) -> DataFrame:
    """Ingest JSON logs matching a pod/year/month/day/hour pattern and report line counts."""
    return write_table(
        export.ingest_pod_logs(spark, root, mask, output), f"{output}/counts"
    )


def validate_logs(
    spark: SparkSession,
    raw_logs: str,
    output: str,
    *,
    rules: str = "",
    domain: str = EMAIL_DOMAIN,
) -> DataFrame:
    """Write raw lines that yield no activity and rows that load-relational would reject."""
    lines = materialize(
        classify_lines(export.read_raw_logs(spark, raw_logs), _read_rules(spark, rules))
    )
    quarantine_dropped_lines(lines, f"{output}/dropped_lines")
    activity = activities_of(lines)
    users = materialize(warehouse.users(activity, domain), "users")
    return loads.check_before_load(users, activity, f"{output}/offenders")


def normalize_logs(
    spark: SparkSession, raw_logs: str, output: str, *, rules: str = ""
) -> None:
    """Normalize logs into a fact table and an event dimension containing the labels."""
    warehouse.write_normalized(_read_activity(spark, raw_logs, rules), output)


def load_relational(
    spark: SparkSession,
    raw_logs: str,
    database: str,
    output: str,
    *,
    location: str = "",
    rules: str = "",
    domain: str = EMAIL_DOMAIN,
    first_idx: int = 0,
) -> None:
    """Convert the raw log CSV to table files, validate them and append them to typed tables."""
    target = Database(spark, database, location)
    loads.load_relational(
        target, raw_logs, _read_rules(spark, rules), output, domain, first_idx
    )


def rebuild_catalog(
    spark: SparkSession,
    raw_logs: str,
    database: str,
    output: str,
    *,
    location: str = "",
    rules: str = "",
    domain: str = EMAIL_DOMAIN,
) -> None:
    """Convert the raw log CSV to headerless files and overwrite the catalog tables with them."""
    target = Database(spark, database, location)
    loads.rebuild_catalog(target, raw_logs, _read_rules(spark, rules), output, domain)


def load_database(
    spark: SparkSession,
    raw_logs: str,
    url: str,
    quarantine: str,
    *,
    properties: str = "",
    connections: int = SqlDatabase.connections,
    rules: str = "",
    domain: str = EMAIL_DOMAIN,
) -> None:
    """Load the raw log CSV into a JDBC database; --properties is a JSON file with credentials."""
    target = _sql_database(url, properties, connections)
    loads.load_database(
        _read_activity(spark, raw_logs, rules), target, quarantine, domain
    )


def append_users(
    spark: SparkSession,
    users: str,
    url: str,
    table: str,
    quarantine: str,
    *,
    properties: str = "",
    connections: int = SqlDatabase.connections,
) -> None:
    """Append users from Parquet to an existing JDBC table."""
    target = _sql_database(url, properties, connections)
    loads.append_users(
        spark.read.schema(HUB_USERS_SCHEMA).parquet(users), target, table, quarantine
    )


def refresh_sorted(
    spark: SparkSession,
    raw_logs: str,
    database: str,
    *,
    location: str = "",
    rules: str = "",
    domain: str = EMAIL_DOMAIN,
) -> DataFrame:
    """Rebuild the users, instances and logs tables from the raw log CSV, sorted by key."""
    target = Database(spark, database, location)
    return loads.refresh_sorted(target, _read_activity(spark, raw_logs, rules), domain)


def drop_sorted(spark: SparkSession, database: str, *, location: str = "") -> None:
    """Drop the tables created by refresh-sorted."""
    loads.drop_sorted(Database(spark, database, location))


def rebuild_activity_mart(
    spark: SparkSession,
    logs_table: str,
    users_table: str,
    database: str,
    *,
    location: str = "",
    key: str = "login",
) -> None:
    """Rebuild the dashboard's data mart of event times, event codes and user names."""
    reports.rebuild_pulse(
        Database(spark, database, location), logs_table, users_table, key
    )


def report_logs(
    spark: SparkSession, logs_table: str, users_table: str, output: str
) -> None:
    """Write reports on restarts, event frequency, most/least active users and daily users."""
    logs, users = _read_warehouse_tables(spark, logs_table, users_table)
    _write_reports(
        output,
        restarts_and_users=reports.count_restarts_and_users(logs),
        event_frequency=reports.rank_events_by_frequency(logs),
        activity_extremes=reports.find_activity_extremes(logs, users),
        daily_active_users=reports.estimate_daily_active_users(logs),
    )


def reconcile(
    spark: SparkSession, relational_logs: str, catalog_logs: str, output: str
) -> DataFrame:
    """Reconcile two warehouse logs tables, writing all metrics and previewing mismatches."""
    metrics = reports.reconcile(
        *_read_warehouse_tables(spark, relational_logs, catalog_logs)
    )
    return write_table(metrics, output).filter("NOT same")


def archive_quotes(spark: SparkSession, quotes: str, output: str) -> None:
    """Write quotes as one Parquet dataset per day."""
    archive.write_daily_datasets(archive.read_quotes(spark, quotes), output)


def import_quotes(spark: SparkSession, folder: str, mask: str, table: str) -> None:
    """Import daily datasets matching a name pattern, overwriting their previous imports."""
    if not archive.import_datasets(spark, folder, mask, table):
        raise SystemExit(f"No dataset matches {mask!r}")


def import_markets(spark: SparkSession, files: str, output: str) -> None:
    """Load market listings from CSV files by header name, and report each file's columns."""
    archive.import_markets(spark, files, output)


def refresh_dashboard(
    spark: SparkSession, quotes: str, markets: str, output: str
) -> None:
    """Rebuild all market dashboard panels."""
    dashboard.refresh(spark, quotes, markets, output)


def aggregate_options(
    spark: SparkSession, quotes: str, database: str, *, location: str = ""
) -> None:
    """Write the quote count and traded volume per option to two tables."""
    table = register_temp_view(archive.read_quotes(spark, quotes), "quotes")
    totals.store_totals(Database(spark, database, location), table)


def encode_tickers(spark: SparkSession, markets: str, output: str) -> None:
    """Write multi-hot encoded sectors and countries per ticker, along with the category list."""
    features.write_ticker_indicators(archive.read_markets(spark, markets), output)


def fit_forest(
    spark: SparkSession, quotes: str, markets: str, year: int, model: str
) -> None:
    """Fit, evaluate and save a random forest for one year's mid prices."""
    fit = models.fit_forest(*_read_market_data(spark, quotes, markets, year), year)
    _evaluate_and_save(spark, fit, model)


def fit_linear(
    spark: SparkSession,
    quotes: str,
    markets: str,
    year: int,
    model: str,
    *,
    penalties: str = ",".join(map(str, models.REG_PARAMS)),
) -> None:
    """Fit, evaluate and save a ridge regression for one year's mid prices."""
    reg_params = [float(penalty) for penalty in penalties.split(",")]
    fit = models.fit_linear(
        *_read_market_data(spark, quotes, markets, year), year, reg_params
    )
    _evaluate_and_save(spark, fit, model)


def score_quotes(
    spark: SparkSession, quotes: str, markets: str, year: int, model: str, output: str
) -> None:
    """Write a saved model's predictions for one year."""
    price_model = models.PriceModel.load(spark, model)
    write_table(
        price_model.score(*_read_market_data(spark, quotes, markets, year), year),
        output,
    )


def ingest_walls(spark: SparkSession, root: str, output: str) -> None:
    """Ingest a crawl's JSON dumps into one nested table and record each file's status."""
    write_table(dumps.ingest_dumps(spark, root, output), f"{output}/outcomes")


def flatten_walls(
    spark: SparkSession,
    root: str,
    output: str,
    quarantine: str,
    *,
    mask: str = "",
    json_lines: bool = False,
) -> None:
    """Flatten wall dumps (one per file, or per line with --json-lines) into deduplicated posts."""
    if not json_lines:
        dumps.write_posts(dumps.read_dumps(spark, root, quarantine, mask or ()), output)
    elif mask:
        raise SystemExit(
            "--mask selects the files of a crawl; it does not apply to --json-lines"
        )
    else:
        dumps.write_posts(dumps.read_dump_lines(spark, root, quarantine), output)


def report_posts(spark: SparkSession, posts: str, output: str) -> None:
    """Write top posts, trends, correlations and word frequencies from flatten-walls output."""
    posts_df = spark.read.parquet(posts)
    _write_reports(
        output,
        top_posts=engagement.get_top_posts(posts_df),
        series=engagement.build_time_series(posts_df),
        by_weekday=engagement.sum_by_weekday(posts_df),
        correlation=engagement.compute_correlation_with_likes(posts_df),
        word_frequencies=engagement.compute_word_frequencies(posts_df),
    )


def load_teachers(spark: SparkSession, files: str, collection: str) -> None:
    """Insert staff documents from JSON arrays, rejecting ids that already exist."""
    teachers.load_teachers(spark, files, collection)


def load_timetable(
    spark: SparkSession, files: str, collection: str, output: str
) -> DataFrame:
    """Append classes from JSON arrays and report those that run all day or have no teacher."""
    entries = timetable.load_timetable(spark, files, collection).documents()
    return timetable.flag_entries(entries, output)


def load_cells(
    spark: SparkSession,
    files: str,
    table: str,
    quarantine: str,
    *,
    columns: str = ",".join(GEOGRAPHY_LAYOUT.columns),
    separator: str = GEOGRAPHY_LAYOUT.separator,
) -> None:
    """Bulk-load delimited lines into a cell table; --columns names the fields after the key."""
    layout = LineLayout(tuple(columns.split(",")), separator)
    bulk_load(
        open_cell_table(spark, table),
        read_numbered_lines(spark, files),
        layout,
        quarantine,
    )


def merge_cells(spark: SparkSession, puts: str, table: str) -> None:
    """Merge a Parquet batch of single-cell writes into a cell table."""
    merge_puts(
        open_cell_table(spark, table), spark.read.schema(CELL_PUTS_SCHEMA).parquet(puts)
    )


def get_cells(spark: SparkSession, table: str, row_keys: str, output: str) -> DataFrame:
    """Export a table's cells for the given comma-separated row keys."""
    return write_table(get_rows(_read_cells(spark, table), row_keys.split(",")), output)


def scan_cells(
    spark: SparkSession,
    table: str,
    output: str,
    *,
    where: str = "",
    drop_missing: bool = False,
) -> DataFrame:
    """Export a table's cells, optionally filtering rows with --where family:qualifier=value."""
    cells = _read_cells(spark, table)
    if where:
        column, _, value = where.partition("=")
        family, _, qualifier = column.partition(":")
        cells = scan_cells_where(
            cells, family, qualifier, value, keep_missing=not drop_missing
        )
    return write_table(cells, output)


def list_files(
    spark: SparkSession,
    location: str,
    output: str,
    *,
    prefix: str = "",
    containing: str = "",
) -> None:
    """Write a bucket's file manifest."""
    write_table(
        manifest.build_file_manifest(spark, location, prefix, containing), output
    )


def describe_communities(spark: SparkSession, location: str, output: str) -> None:
    """Write each community's latest description and report unreadable files."""
    descriptions_df = descriptions.describe_communities(
        spark, location, f"{output}/problems"
    )
    write_table(descriptions_df, f"{output}/descriptions")


def track_members(spark: SparkSession, location: str, output: str) -> None:
    """Write total, gained and lost member counts per community and snapshot."""
    members.track_members(spark, location, output)


def read_files(
    spark: SparkSession, location: str, output: str, *, containing: str = ""
) -> None:
    """Write one row per file in a bucket, containing its key and text."""
    write_table(read_whole_files(spark, location, containing), output)


def sync_buckets(spark: SparkSession, source: str, target: str, report: str) -> None:
    """Copy missing objects to the target bucket and report per-key status; fail on copy errors."""
    result = sync.sync_buckets(spark, source, target)
    write_table(result.objects, report)
    if result.failed:
        raise SystemExit(f"{result.failed} objects could not be copied; see {report}")


def count_words(
    spark: SparkSession, files: str, output: str, *, lower: bool = False
) -> None:
    """Count the words in text files."""
    word_counts.count_words(spark, files, output, lower)


def count_ratings(
    spark: SparkSession, files: str, output: str, *, no_header: bool = False
) -> DataFrame:
    """Count hotel reviews per rating in CSV files."""
    return flatfiles.write_rating_histogram(
        _read_csv_lines(spark, files, no_header), output
    )


def count_platforms(
    spark: SparkSession, files: str, output: str, *, no_header: bool = False
) -> DataFrame:
    """Count video games per platform in CSV files."""
    return flatfiles.write_games_per_platform(
        _read_csv_lines(spark, files, no_header), output
    )


def top_games(
    spark: SparkSession,
    files: str,
    output: str,
    *,
    count: int = 5,
    no_header: bool = False,
) -> DataFrame:
    """Find the best-selling games in Japan from CSV files."""
    return flatfiles.write_top_games_in_japan(
        _read_csv_lines(spark, files, no_header), output, count
    )


def top_coins(
    spark: SparkSession,
    files: str,
    output: str,
    *,
    count: int = 10,
    no_header: bool = False,
) -> DataFrame:
    """Find the coin records with the highest 24-hour volume in CSV files."""
    return flatfiles.top_coins(_read_csv_lines(spark, files, no_header), output, count)


def stream(
    spark: SparkSession,
    kind: str,
    arrivals: str,
    output: str,
    *,
    file_format: str = "parquet",
    interval: str = "",
    move_to: str = "",
    rules: str = "",
) -> None:
    """Stream updates into <output>/table. Kinds: logs, hourly, users, totals, cells and posts."""
    options = export.RAW_LOG_CSV.read_options() if file_format == "csv" else {}
    checkpoint_dir = f"{output}/checkpoint"
    feed = Feed(
        arrivals,
        checkpoint_dir,
        file_format,
        options,
        interval=interval,
        archive=move_to,
    )
    path = f"{output}/table"
    match kind:
        case "logs":
            job = log_streams.ingest_logs(
                feed, _read_rules(spark, rules), path, f"{output}/dropped"
            )
        case "hourly":
            table = log_streams.hourly_counts_table(spark, path)
            job = log_streams.track_hourly_counts(
                feed, _read_rules(spark, rules), table
            )
        case "users":
            table = log_streams.user_dimension_table(spark, path)
            job = log_streams.track_users(feed, _read_rules(spark, rules), table)
        case "totals":
            table = market_streams.option_totals_table(spark, path)
            job = market_streams.track_option_totals(feed, table)
        case "cells":
            job = cell_streams.apply_puts(feed, open_cell_table(spark, path))
        case "posts":
            job = wall_streams.track_posts(feed, wall_streams.posts_table(spark, path))
        case _:
            raise SystemExit(f"There is no stream of kind {kind!r}")
    job.awaitTermination()


def _read_rules(spark: SparkSession, path: str) -> DataFrame:
    if not path:
        raise SystemExit(
            "Choose the activity rules: --rules <Parquet table>, or --rules stock"
        )
    if path == "stock":
        return build_default_rules(spark)
    return spark.read.schema(ACTIVITY_RULES_SCHEMA).parquet(path)


def _sql_database(url: str, properties: str, connections: int) -> SqlDatabase:
    settings = (
        json.loads(Path(properties).read_text(encoding="utf-8")) if properties else {}
    )
    return SqlDatabase(url, settings, connections)


def _read_cells(spark: SparkSession, table: str) -> DataFrame:
    require_folder(spark, table)
    return open_cell_table(spark, table).read()


def _read_activity(spark: SparkSession, raw_logs: str, rules: str) -> DataFrame:
    return extract_activity(
        export.read_raw_logs(spark, raw_logs), _read_rules(spark, rules)
    )


def _read_warehouse_tables(spark: SparkSession, *names: str) -> list[DataFrame]:
    return [loads.with_plain_names(spark.table(name)) for name in names]


def _write_reports(output: str, **tables: DataFrame) -> None:
    for name, df in tables.items():
        write_table(df, f"{output}/{name}")


def _read_csv_lines(spark: SparkSession, files: str, no_header: bool) -> DataFrame:
    lines = read_numbered_lines(spark, files)
    return lines if no_header else drop_headers(lines)


def _read_market_data(
    spark: SparkSession, quotes: str, markets: str, year: int
) -> tuple[DataFrame, DataFrame]:
    return archive.read_for_year(spark, quotes, year), archive.read_markets(
        spark, markets
    )


def _evaluate_and_save(spark: SparkSession, fit: models.Fit, path: str) -> None:
    if fit.model.regressor is None:
        raise SystemExit("That year has no complete rows, so no model was stored")
    fit.report_test_errors()
    fit.model.save(spark, path)
