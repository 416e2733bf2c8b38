"""Tests for log parsing and reports. All log lines and users are synthetic."""

import datetime
import json
import random
import time

import pytest

from tallymill.plans.logs import export, queries, reports
from tallymill.plans.logs.activity import (
    classify_lines,
    extract_activity,
    quarantine_dropped_lines,
)
from tallymill.plans.logs.duckdb_sql import ACTIVITY, PARSED_LOG_LINES
from tallymill.plans.logs.parsing import with_line_fields, with_pod_fields
from tallymill.plans.logs.rules import (
    SHADOWED_CODES,
    DEFAULT_RULES,
    build_default_rules,
)
from tallymill.sources.catalog import register_temp_view
from tallymill.sources.scratch import materialize
from tests.awkward_tables import RULES, log_line, log_record, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)

HEADER = "I 2024-01-02 03:04:05.678 Hub"


def test_parsing_random_lines_matches_reference_sql(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        "[",
        "]",
        ":",
        "/",
        " ",
        "\n",
        "a ",
        "я\xa0",
        "😀\t",
        "b:757 ",
        "c:567:3",
        "d ",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randint(0, 30))) for _ in range(5000)]
    tables = {"hub_logs": [log_record(line) for line in lines], "activity_rules": RULES}
    input_dir = write_tables(tmp_path, tables)
    assert_matches_sql(
        queries.parse_log_lines(spark, input_dir), input_dir, PARSED_LOG_LINES
    )
    activity_df = queries.hub_activity(spark, input_dir)
    assert activity_df.count() > 50
    assert_matches_sql(activity_df, input_dir, ACTIVITY)


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (
            f"[{HEADER} base:757] User logged in: ann\n",
            ("base", "757", "User logged in: ann"),
        ),
        (f"[{HEADER} base:757", ("base", "757", "")),
        (f"xx[{HEADER} base:757] hi", ("base", "757", "7] hi")),
        (f"[{HEADER} base] hi ", ("", "", f"[{HEADER} base] hi ")),
        (None, ("", "", None)),
    ],
)
def test_parses_log_header(frame, line, expected):
    parsed_df = with_line_fields(frame([(line,)], "log string"))
    assert collect_rows(parsed_df.select("event_type", "event_code", "message")) == [
        expected
    ]


@pytest.mark.parametrize(
    ("metadata", "expected"),
    [
        ("Row(container_image='hub:1', host='n1', pod_name='a')", ("hub:1", "a", "n1")),
        ("Row(container_image=None, host='n1', pod_name='')", ("n1", "", "n1")),
        ("Row(host='n1', pod_name=None)", (None, None, "n1")),
        (None, (None, None, None)),
    ],
)
def test_parses_pod_metadata(frame, metadata, expected):
    parsed_df = with_pod_fields(frame([(metadata,)], "kubernetes string"))
    assert collect_rows(parsed_df.select("img", "hub", "host")) == [expected]


def test_repeated_marker_without_quotes_is_scanned_in_one_pass(frame):
    parsed_df = with_pod_fields(frame([("host=" * 60_000,)], "kubernetes string"))
    start_time = time.monotonic()
    assert collect_rows(parsed_df.select("host")) == [(None,)]
    assert time.monotonic() - start_time < 5


def test_activity_has_typed_columns_and_utc_timestamp(table):
    logs_df = table("hub_logs", [log_record(log_line(738, "bob's, server"))])
    timestamp = datetime.datetime(2023, 1, 2, 3, 4, 5, 678000)
    assert collect_rows(extract_activity(logs_df, table("activity_rules", RULES))) == [
        (timestamp, "hub-a", "hub:1", "n1", 738, "base", "launch abandoned", "bob")
    ]


def test_every_default_rule_extracts_login(spark, table):
    records, expected = [], []
    for codes, separator, index, removals, label in DEFAULT_RULES:
        tokens = ["filler"] * 6
        tokens[index] = "".join(removals) + "ann"
        records += [
            log_record(log_line(code, (separator or " \t").join(tokens)))
            for code in codes
        ]
        expected += [(code, label, "ann") for code in codes]
    assert len(expected) == 55

    def extract_logins(**options):
        activity_df = extract_activity(
            table("hub_logs", records), build_default_rules(spark), **options
        )
        return activity_df.select("event_code", "log", "login")

    assert_same_rows(extract_logins(include_shadowed=True), expected)
    assert_same_rows(
        extract_logins(), [row for row in expected if row[0] not in SHADOWED_CODES]
    )


def test_dropped_lines_are_quarantined_with_reason(spark, table, tmp_path):
    reasons = {
        "free text": "no_header",
        log_line(9999, "ann"): "unknown_code",
        log_line(43, "ann"): "shadowed_rule",
        log_line(380, "too short"): "no_login",
    }
    logs_df = table(
        "hub_logs", [log_record(line) for line in (*reasons, log_line(757, "ann"))]
    )
    quarantine_dropped_lines(
        classify_lines(logs_df, table("activity_rules", RULES)), str(tmp_path)
    )
    quarantined_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(quarantined_df.select("log", "outcome"), list(reasons.items()))


def test_export_includes_only_directories_matching_glob(spark, tmp_path):
    log_root = tmp_path / "tree"
    for hour_dir in (
        "2022/12/31/23",
        "2023/01/01/08",
        "2023/01/02/09",
        "2023/02/01/08",
    ):
        (log_root / hour_dir).mkdir(parents=True)
        record = {
            "date": hour_dir,
            "kubernetes": {"host": "n1", "other": 1},
            "log": "a;\n",
        }
        (log_root / hour_dir / "records.log").write_text(json.dumps(record))

    def run_export(pattern, root="tree"):
        output_paths = f"{tmp_path}/csv", f"{tmp_path}/damaged"
        return collect_rows(
            export.export_raw_logs(spark, f"{tmp_path}/{root}", pattern, *output_paths)
        )

    # This line is deliberately truncated.
    (log_root / "2023/01/01/08/cut.log").write_text('{"log": "a"')
    assert len(run_export("2023", root="tr*")) == 3
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/damaged").select("line"), [('{"log": "a"',)]
    )
    assert sorted(row[0] for row in run_export("2023/*/*/08")) == [
        "2023/01/01/08",
        "2023/02/01/08",
    ]
    pod_metadata = "Row(container_image=None, host='n1', pod_name=None)"
    assert run_export("2022/*/*/*") == [
        ("2022/12/31/23", pod_metadata, "a;\n", None, None)
    ]
    assert run_export("2024") == []
    with pytest.raises(FileNotFoundError):
        run_export("2023", root="mistyped")


@pytest.mark.parametrize(
    "email", ["x' OR '1'='1", "a\\'; --", "${spark.app.name}", ":key {x}"]
)
def test_email_filter_is_safe_from_sql_injection(spark, frame, email):
    logs_view = register_temp_view(
        frame([("ann",), ("ann",), ("bob",)], "who string"), "logs"
    )
    users_view = register_temp_view(
        frame([("ann", email), ("bob", "other")], "who string, email string"), "users"
    )
    assert collect_rows(
        reports.count_user_entries(spark, logs_view, users_view, "who", email)
    ) == [(email, 2)]


def test_only_percent_and_underscore_are_wildcards(spark, table):
    rows = [("a", "A\\b", None), ("b", "Ab", None), ("c", None, None)]
    users_view = register_temp_view(table("hub_users", rows), "users")
    assert collect_rows(reports.search_users(spark, users_view, "_\\%")) == rows[:1]


def test_tied_users_are_both_most_and_least_active(frame, table):
    logs_df = frame([("ann",), ("bob",)], "login string")
    extremes_df = reports.find_activity_extremes(
        logs_df, table("hub_users", [("ann", "Ann", "a@x")] * 2)
    )
    users = [("ann", "Ann", "a@x", 1), ("bob", None, None, 1)]
    assert_same_rows(
        extremes_df, [(extreme, *row) for extreme in ("most", "least") for row in users]
    )


def test_reconciliation_reports_count_mismatches(frame):
    schema = "hub string, login string, log string"
    common_rows = [("a", "ann", "in"), (None, "ann", None)]
    report_df = reports.reconcile(
        frame(common_rows, schema), frame([*common_rows, ("a", "bob", "out")], schema)
    )
    assert_same_rows(
        report_df,
        [
            ("rows", "", 2, 3, False),
            ("restarts", "", 1, 1, True),
            ("users", "", 1, 2, False),
            ("events", "in", 1, 1, True),
            ("events", "out", 0, 1, False),
        ],
    )


@pytest.mark.parametrize(
    ("entries", "totals", "events"),
    [
        ([], (0, 0, 0), {}),
        ([(None, None, None)] * 2, (2, 0, 0), {}),
        (
            [("", "", ""), ("", "", ""), ("a", "a", "a"), ("a", "A", "a ")],
            (4, 2, 3),
            {"": 2, "a": 1, "a ": 1},
        ),
    ],
    ids=["no rows", "nulls", "repeated and empty text"],
)
def test_reconciliation_handles_edge_cases(frame, entries, totals, events):
    logs_df, empty_df = (
        frame(rows, "hub string, login string, log string") for rows in (entries, [])
    )
    metrics = [
        (measure, "", n) for measure, n in zip(("rows", "restarts", "users"), totals)
    ]
    metrics += [("events", label, n) for label, n in events.items()]
    assert_same_rows(
        reports.reconcile(logs_df, logs_df), [(*key, n, n, True) for *key, n in metrics]
    )
    assert_same_rows(
        reports.reconcile(logs_df, empty_df),
        [(*key, n, 0, n == 0) for *key, n in metrics],
    )


def test_reconciliation_scans_each_table_once(frame):
    logs_df = frame([("a", "ann", "in")], "hub string, login string, log string")
    report_df = reports.reconcile(materialize(logs_df), materialize(logs_df))
    assert physical_plan(report_df).count("FileScan") == 2


def test_ingestion_counts_valid_and_malformed_lines_for_selected_pods(spark, tmp_path):
    # Some lines are deliberately malformed.
    logs_by_dir = {
        "hub a+b/2023/01/01/08": '{"log": "a"}\n{"log": "b"\n{}\n',
        "hub a+b/2023/01/01/09": "[{}]\n{} {}\n",
        "pod=hub%2Fc/year=2023/month=02/day=03/hour=04": "{}",
        "hub a+b/2022/01/01/08": "{}",
        "Hub/2023/01/01/08": "{}",
    }
    for hour_dir, text in logs_by_dir.items():
        (tmp_path / "pods" / hour_dir).mkdir(parents=True)
        (tmp_path / "pods" / hour_dir / "a.log").write_text(text)
    expected = [
        ("hub a+b", datetime.date(2023, 1, 1), 2, 3, 1),
        ("hub/c", datetime.date(2023, 2, 3), 1, 0, 1),
    ]
    for _ in range(2):
        counts_df = export.ingest_pod_logs(
            spark, f"{tmp_path}/pods", "hub*/2023", f"{tmp_path}/out"
        )
        assert_same_rows(counts_df, expected)
    ingested_df = spark.read.parquet(f"{tmp_path}/out/records").select("pod", "log")
    assert_same_rows(
        ingested_df, [("hub a+b", "a"), ("hub a+b", None), ("hub/c", None)]
    )


def test_ingestion_compacts_small_hourly_files(spark, tmp_path):
    days = [datetime.date(2023, 1, day) for day in range(1, 11)]
    for day in days:
        for hour in range(24):
            hour_dir = tmp_path / f"pods/hub/{day:%Y/%m/%d}/{hour:02}"
            hour_dir.mkdir(parents=True)
            (hour_dir / "a.log").write_text("{}\n{}\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    counts_df = export.ingest_pod_logs(
        session, f"{tmp_path}/pods", "hub*/2023", f"{tmp_path}/out"
    )
    assert_same_rows(counts_df, [("hub", day, 48, 0, 24) for day in days])
    ingested_df = spark.read.parquet(f"{tmp_path}/out/records")
    assert ingested_df.count() == 480 and len(ingested_df.inputFiles()) == 1


def test_default_rules_extract_login_from_sample_messages(spark, table):
    messages = {
        257: "Adding user ann to proxy /user/ann/",
        651: "Creating oauth client hub-user-ann",
        664: "Server ann is ready",
        681: "ann's server failed to start in 300 seconds",
        1143: "User ann: server is slow to stop",
        1840: "Attempting to create pod jupyter-ann, with timeout 3",
        1887: "PVC claim-ann already exists",
        1997: "Deleting pod hub/jupyter-ann",
    }
    logs_df = table(
        "hub_logs", [log_record(log_line(*entry)) for entry in messages.items()]
    )
    logins_df = extract_activity(logs_df, build_default_rules(spark)).select(
        "event_code", "login"
    )
    assert_same_rows(logins_df, [(code, "ann") for code in messages])
