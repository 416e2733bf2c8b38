import csv
import datetime
import random

import pytest
from pyspark.sql import functions as F

from tallymill.functions import paths, text, times
from tallymill.functions.delimited import split_raw_fields, unquote
from tallymill.functions.numbers import decimal_number, measurement
from tallymill.functions.russian import stem_names
from tests.support import collect_rows


@pytest.fixture
def evaluate(frame):
    def evaluate_expression(expression, values, data_type="string"):
        df = frame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in collect_rows(df.select(expression(F.col("value"))))]

    return evaluate_expression


def random_texts(alphabet: str) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(3000)]


def test_tokens_and_strip_match_python(evaluate):
    texts = random_texts("aя😀\N{ZERO WIDTH SPACE}" * 8 + text.WHITE_SPACE)
    assert evaluate(text.tokens, texts) == [tuple(value.split()) for value in texts]
    assert evaluate(text.strip, texts) == [value.strip() for value in texts]


def test_ascii_tokens_preserve_non_delimiter_whitespace(evaluate):
    actual = evaluate(text.ascii_tokens, [" a\xa0b\t\r\nc\x0bd\fe ", "", None])
    assert actual == [("a\xa0b", "c\x0bd", "e"), (), None]


def test_csv_fields_match_python_csv_reader(evaluate):
    lines = random_texts('a ,,""\\😀')
    fields = evaluate(lambda line: F.transform(split_raw_fields(line), unquote), lines)
    assert fields == [tuple(next(csv.reader([line]))) for line in lines]


def test_large_quoted_field_is_not_truncated(evaluate):
    line = '"' + 'a,""' * 200_000 + '",5'
    fields = evaluate(
        lambda value: F.transform(split_raw_fields(value), unquote), [line]
    )
    assert fields == [('a,"' * 200_000, "5")]


def test_decimal_number_parses_only_finite_decimals(evaluate):
    valid = {"1": 1.0, "-1.5": -1.5, "+.5": 0.5, "5.": 5.0, "1.2e+09": 1.2e9}
    invalid = [
        "",
        ".",
        "?",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1,2",
        " 1",
        "1\n",
        "１",
        None,
    ]
    assert evaluate(decimal_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_measurement_converts_nan_to_null(evaluate):
    assert evaluate(measurement, [0.5, float("nan"), None], "float") == [
        0.5,
        None,
        None,
    ]


def test_date_parsing_is_strict(evaluate):
    invalid = [
        "02/30/2016",
        "2/9/2016",
        "02/09/16",
        "13/01/2016",
        "02/09/2016\n",
        "2016-02-09",
        None,
    ]
    parsed = evaluate(times.month_first_date, ["02/29/2016", *invalid])
    assert parsed == [datetime.date(2016, 2, 29), *[None] * len(invalid)]


def test_timestamp_parsing_is_strict_and_uses_utc(evaluate):
    invalid = [
        "2023-03-12 02:30:00.12",
        "2023-03-12 24:00:00.000",
        "2023-03-12T02:30:00.123",
        "",
    ]
    parsed = evaluate(
        times.millisecond_timestamp, ["2023-03-12 02:30:00.123", *invalid]
    )
    assert parsed == [
        datetime.datetime(2023, 3, 12, 2, 30, 0, 123000),
        *[None] * len(invalid),
    ]


def test_days_and_hours_use_utc_before_and_after_epoch(evaluate):
    def extract_day_and_hour(seconds):
        instant = times.from_epoch_seconds(seconds)
        return F.struct(
            times.utc_day(instant), F.unix_seconds(times.utc_hour_start(instant))
        )

    assert evaluate(extract_day_and_hour, [-1, 0, 3600, 2**62], "bigint") == [
        (datetime.date(1969, 12, 31), -3600),
        (datetime.date(1970, 1, 1), 0),
        (datetime.date(1970, 1, 1), 3600),
        (None, None),
    ]


def test_snapshot_community_is_prefix_before_timestamp(evaluate):
    stamp = "2022-11-10-05-00-00-000001"
    keys = [
        f"a-1-{stamp}/x/y",
        f"-{stamp}/x",
        f"a-{stamp}",
        f"x/a-{stamp}/y",
        f"{stamp}/x",
    ]
    communities = evaluate(
        lambda key: paths.snapshot_community(paths.snapshot_folder(key)), keys
    )
    assert communities == ["a-1", "", None, None, None]
    assert evaluate(paths.snapshot_stamp, keys) == [stamp, stamp, None, None, stamp]


DECLENSIONS = [
    "иванов иванова иванову ивановым иванове ивановой ивановы ивановых ивановыми",
    "пушкин пушкина пушкину пушкиным пушкине пушкиной",
    "невский невского невскому невским невском невская невской невскую невские невских",
    "толстой толстого толстому толстым толстая",
    "иван ивана ивану иваном иване",
    "пётр петр петра петром",
    "петров петрова",
    "петрович петровича петровичем",
    "анна анны анне анну анной",
    "мария марии марию марией",
    "сергей сергея сергею сергеем сергее",
    "вадим вадима вадиму вадимом",
    "николай николая николаю николаем николае",
    "ли",
]


def test_declensions_share_one_unique_stem_per_name(evaluate):
    stems = evaluate(lambda forms: F.split(stem_names(forms), " "), DECLENSIONS)
    assert [sorted(set(forms)) for forms in stems] == [[forms[0]] for forms in stems]
    assert len({forms[0] for forms in stems}) == len(DECLENSIONS)
