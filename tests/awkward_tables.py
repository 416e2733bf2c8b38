"""Small input tables covering edge cases.

All values, including the deliberately malformed log lines, CSV lines and JSON files, are
synthetic test data.
"""

import datetime
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.records import arrow_schema
from tallymill.sources.tables import SCHEMAS

POD = "Row(container_image='hub:1', host='n1', pod_name='hub-a')"
OLD = "2022-11-10-05-00-00-000001"
NEW = "2022-11-17-05-00-00-000002"


def log_record(
    log: str | None, pod: str | None = POD, date: str = "2023-01-02T03:04:06Z"
) -> tuple:
    return date, pod, log, "stdout", "2023-01-02T03:04:05.678000Z"


def log_line(
    code: int | str, message: str, at="2023-01-02 03:04:05.678", kind="base"
) -> str:
    return f"[I {at} Hub {kind}:{code}] {message}\n"


RULES = [
    ("43", None, -1, [], "signed out", True),
    ("380", None, 3, [], "launch failed", False),
    ("567", "/", 2, [], "peer left ", False),
    ("600", ".", 1, [], 'odd, "quoted"; label', False),
    ("738", None, 0, [",", "'s"], "launch abandoned", False),
    ("757", None, -1, [], "signed in", False),
    ("1997", "-", -1, [], "container discarded", False),
]

HUB_LOGS = [
    *[log_record(log_line(757, "User logged in: labwatch"))] * 3,
    *(
        log_record(log)
        for log in (
            None,
            "",
            " ",
            '#start\r\nof; a "quoted" \\ text\rwith \\" all\n',
            '"',
            "[]",
            "[I 2023-01-02 03:04:05.678 Hub] start",
            "[I 2023-01-02 03:04:05.678 Hub base] hi",
            "[I 2023-01-02 03:04:05.678 Hub base:757",
            "[I 2023-01-02 03:04:05.678 Hub base:] no code",
            "[I 2023-01-02 03:04:05.678 Hub :757:9 extra] untyped",
            "[I\xa02023-01-02\t03:04:05.678\u3000Hub base:757]\u2003User\xa0анна\u2028",
            "😀x" + log_line(738, "shifted"),
            log_line(43, "User logged out: ann"),
            log_line("0757", "padded code"),
            log_line(9999, "no rule can restart this"),
            log_line(380, "too short"),
            log_line(738, ",'s nothing left"),
            log_line(738, "bob',s server"),
            log_line(567, "/user/ann /api"),
            log_line(567, "/user/ann/api"),
            log_line(567, '/user/ a,"b";\r\nc\\/api'),
            log_line(567, "/user//api"),
            log_line(600, "a.dotted.name"),
            log_line(1997, "Deleting pod jupyter-ann-lee"),
            log_line(757, "ANN", at="2023-02-30 03:04:05.678"),
            log_line(757, "ann", at="2023-01-02 03:04:05.6"),
            log_line(757, "ann", at="2023-01-02 25:04:05.678"),
            log_line(757, "ann", at="2023-03-12 02:30:00.999"),
            log_line(757, "ann", at="1969-12-31 23:59:59.500"),
            log_line(757, "я" * 32),
            log_line(757, "x" * 33),
            log_line(757, "ann", kind="k" * 33),
            log_line(757, "ann", kind="k" * 65),
        )
    ),
    *(
        log_record(log_line(757, "User logged in: cy"), pod)
        for pod in (
            None,
            "",
            "Row(host='n1')",
            "Row(container_image=None, host='', pod_name='')",
            "Row(host='n1', pod_name='never closed",
            "Row(host='n1', pod_name=None)",
            f"Row(pod_name='{'p' * 21}')",
            f"Row(pod_name='{'p' * 65}')",
        )
    ),
    *(
        log_record("shipped", date=date)
        for date in (
            "",
            "2023-13-01T00:00:00Z",
            "2022-12-31T23:59:59Z",
            "2023-01-01T00:00:00.5Z",
        )
    ),
    ("2023-01-02T03:04:06Z", None, None, None, None),
]

HUB_USERS = [
    *[("labwatch", "Lab Watch", "labwatch@hub.example")] * 2,
    ("labwatch", None, None),
    ("ann", "Test Ann", "ann@hub.example"),
    ("Ann", "test ann", "labwatch@hub.example"),
    ("bob", "n" * 129, ""),
    ("y" * 32 + " ", "Idle", "e" * 129),
]


def make_quote(
    symbol="A", date="01/04/2016", price=10.0, option="A1", **changes
) -> dict:
    return {
        "base_symbol": symbol,
        "base_price": price,
        "option_symbol": option,
        "type": "call",
        "expiration": "06/17/2016",
        "date": date,
        "strike": 10.0,
        "last": 1.25,
        "bid": 1.0,
        "ask": 2.0,
        "volume": 5.0,
    } | changes


OPTION_QUOTES = [
    *(
        make_quote(symbol, f"01/{day:02d}/2016", price)
        for day in range(1, 29)
        for symbol, price in (
            ("A", 10 + day / 4),
            ("FLAT", 0.1),
            ("ZERO", 0.0),
            ("UNLISTED", day),
        )
    ),
    *(make_quote(date=date) for date in (None, "", "1/4/2016", "02/30/2016")),
    *(make_quote(date=date) for date in ("2016-01-04", "01/04/2016 ")),
    *(
        make_quote(type=option_type, date="01/20/2016")
        for option_type in (None, "", "put", "CALL")
    ),
    make_quote(date="12/31/2015", flags=""),
    make_quote(date="01/20/2016", option=None, price=1.0),
    make_quote(date="01/21/2016", option="A0", price=math.nan),
    make_quote(date="01/22/2016", option="", price=3.0, flags="x"),
    make_quote("NOPRICE", price=None, bid=0.0, volume=math.nan),
    make_quote("a", bid=None, strike=math.nan, expiration="soon", flags="X"),
    make_quote(None, ask=math.nan, last=None),
    {},
]

MARKETS = [
    ("A", "Food, Drink", "Snacks", "Île", 1.5),
    ("A", 'food "drink"', "Snacks", " Île ", math.nan),
    ("A", "Food, Drink", "Snacks", "Île", 1.5),
    ("FLAT", None, None, "St. Orvel", None),
    ("ZERO", "", "", None, 2.0),
    ("", "Line\nbreak", "Empty", "None", 0.0),
    (None, "Only without a ticker", "Snacks", "Nowhere", 4.0),
    (None, None, None, None, None),
]


def post(post_id=1, text="word " * 30, likes=1, **changes) -> dict:
    return {
        "id": post_id,
        "owner_id": 7,
        "date": 1668000000,
        "post_type": "post",
        "text": text,
        "comments": {"count": 2},
        "likes": {"count": likes},
        "reposts": {"count": None if likes is None else likes % 3},
    } | changes


GROUP = {"id": 1, "name": "Клуб Жар", "screen_name": "123", "type": "page"}
_COPY = post(likes=5, post_type="copy")

WALL_DUMPS = [
    (
        f"a-{OLD}/wall_owner_id_1.json",
        3,
        [],
        [GROUP, GROUP, None],
        [post(), post(), _COPY],
    ),
    (
        f"a-{OLD}/walls/wall_owner_id_7.json",
        1,
        None,
        [GROUP],
        [post(2, "only\nin  the old one")],
    ),
    (
        f"a-{NEW}/walls/wall_owner_id_7.json",
        2,
        [],
        [{}],
        [post(likes=9), post(likes=8), None, {}],
    ),
    (f"a-{NEW}/walls/wall_owner_id_8.json", 1, None, [], [post(3, "no group")]),
    (
        f"a-{NEW}/walls/other.json",
        1,
        None,
        [GROUP],
        [post(4, "", date=-1), post(5, None, None)],
    ),
    (f"a-b-{OLD}/walls/wall_owner_id_9.json", 1, None, [GROUP], [post(6, date=None)]),
    (f"a-b-{NEW}/wall_owner_id_2.json", None, None, None, None),
    (
        f"_клуб 1-{NEW}/wall_owner_id_3.json",
        1,
        None,
        [GROUP],
        [post(7, "😀😀😀😀 " * 50)],
    ),
    (f"c-{NEW}/wall_owner_id_4.json/inside", 1, None, [GROUP], [post(8)]),
    (f"d[1]{{x}}*-{NEW}/wall_owner_id_5.json", 1, None, [GROUP], [post(9)]),
    (f"{NEW}/bare.json", 1, None, None, [post(10), post(11, owner_id=None)]),
    ("loose.json", 0, None, [GROUP], []),
]

_MODIFIED = datetime.datetime(2022, 11, 20)
_DESCRIPTIONS = {
    "good": b'[\n {"name": " \\u041a\\n", "status": null},\n {}, {}\n]\n',
    "good-too": b'[{"name": "x", "description": "y", "status": "z", "more": [1]}]',
    "empty": b"[]",
    "blank": b"",
    "cut": b'[{"name": "x"}, {"na',
    "object": b'{"name": "x"}',
    "mixed": b'[{"name": "x"}, 2]',
    "hole": b'[{"name": "x"}, null]',
    "trailing": b'[{"name": "x"}] and more',
    "continued": b'[{"name": "x"}],"more":1',
    "quotes": b"[{'name': 'x'}]",
    "latin1": b'[{"name": "\xe9"}]',
}
_EDGE_CASE_KEYS = (
    "_DONE",
    ".hidden",
    "a b/я%20.gz",
    "",
    "/lead",
    "trail/",
    "a//b",
    "../up",
    "long" * 99,
)

BUCKET_OBJECTS = [
    (key, bucket, _MODIFIED, body)
    for key, bucket, body in (
        *(
            (f"{name}-{NEW}/{name}.json", "source", body)
            for name, body in _DESCRIPTIONS.items()
        ),
        *((key, "source", key.encode()[:3]) for key in _EDGE_CASE_KEYS),
        (f"gone-{OLD}/gone.json", "source", b'[{"name": "old"}]'),
        (f"gone-{NEW}/deep/er/file", "source", b"\x00\xff"),
        ("both", "source", b"new"),
        ("both", "target", b"stale"),
        ("clash", "source", b"file"),
        ("clash/child", "target", b"extra"),
        ("elsewhere", "archive", b"ignored"),
    )
]

_DOCENT = {"position": "доцент", "faculty": "f"}

TEACHERS = [
    *[(1, "ВЕЛЬМАРОВ  Иван", [_DOCENT, _DOCENT])] * 2,
    (1, "Вельмарова Анна", [{"position": "доцент "}]),
    (2, "Ли-Вельмаров, Ян", [None, {}]),
    (3, "Дорвецкий2 И.", []),
    (4, None, None),
    (5, "", [_DOCENT]),
    (6, "😀", None),
    (7, "￠", None),
]

COURSES = [
    *[(1, "x", "Теория")] * 2,
    (1, None, "Теория"),
    (1, "x", None),
    (4, "y", "Азы"),
    (99, "unknown", "c"),
    (None, None, None),
]

_START = datetime.datetime(2024, 3, 10, 2, 30)

TIMETABLE = [
    *[(_START, _START, "s", "11:10–12:45", False, True, 1)] * 2,
    (_START, None, "s", "11:10-12:45", True, False, None),
    (None, None, None, "", True, None, None),
    (None,) * 7,
]

_VOLUMES = (
    "5",
    "5",
    " +.5e1\xa0",
    "5.",
    '"7"',
    "?",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "",
)
_FILES = {
    ("reviews", "a.csv"): [
        "Review,Rating",
        *(
            "good,5",
            "good,5",
            "x, 5",
            '"a, ""b""",4,more',
            '"cut, short',
            "",
            "x,",
            'x,"a\tb"',
        ),
        *(
            'say "hi, there",3',
            '"ends with """,2',
            '"closed" late,1',
            'x,"1,""2"""',
            'x,"open',
        ),
        f'"{"long, " * 20_000}",5',
    ],
    ("coins", "a.csv"): [
        "header",
        *(f"c,C,1,0,0,0,{volume},9,d1" for volume in _VOLUMES),
    ],
    ("coins", "b.csv"): [
        "header",
        *(f'" w, {n % 3} ",W,1,0,0,0,{n % 4},9, d2 ' for n in range(14)),
        *(",E,1,0,0,0,8", 'x,X,1,0,0,0,"$1,200",9,d1', "cut,C", "n,N,1,0,0,0,-3,9,"),
    ],
    ("coins", "only_header.csv"): ["header"],
    ("games", "a.csv"): [
        "header",
        *(
            f"1,{name},{system},y,g,p,0,0,1.5"
            for name in ("", '"B, 2"')
            for system in ("", "p")
        ),
        *(
            "2,Cut,P",
            "3,Na, P,y,g,p,0,0,N/A",
            "4,Best,P,y,g,p,0,0, 2 ",
            "5,Worst,P,y,g,p,0,0,0",
        ),
    ],
    ("geo", "a.csv"): [
        "9,Old,1,2,3,4,5,6,7",
        "09,Vestomir",
        ",no key",
        "no comma",
        "",
        "3,,x",
    ],
    ("geo", "b.csv"): [
        "9,First",
        "9,Second,",
        '4,"Vestomir, Upper",1,2,3,4,5,6,7',
        "5,Vestomir",
    ],
}

FLAT_LINES = [
    (folder, name, line_number, line)
    for (folder, name), lines in _FILES.items()
    for line_number, line in enumerate(lines, start=1)
]

CELL_PUTS = [
    *[("9", "ip", "", "a", 5)] * 2,
    ("9", "ip", "", "b", 5),
    ("9", "ip", "", "z", 4),
    ("9", "regname", "", "", -1),
    ("5", "city", "", "Moved", 0),
    ("6", "city", "former", "Elsewhere", 1),
]

DOCUMENTS = list(
    enumerate(
        [
            None,
            "",
            " \n ",
            *["Data  data, DATA\tdata\r\nform\ffeed"] * 2,
            "no\xa0break vertical\x0btab unit\x1fseparator next\x85line",
            'ΟΔΟΣ İz "quoted" 😀',
        ]
    )
)

TABLES = {
    "hub_logs": HUB_LOGS,
    "activity_rules": RULES,
    "hub_users": HUB_USERS,
    "option_quotes": OPTION_QUOTES,
    "markets": MARKETS,
    "wall_dumps": WALL_DUMPS,
    "bucket_objects": BUCKET_OBJECTS,
    "teachers": TEACHERS,
    "courses": COURSES,
    "timetable": TIMETABLE,
    "flat_lines": FLAT_LINES,
    "cell_puts": CELL_PUTS,
    "documents": DOCUMENTS,
}


def build_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, using the declared schema of ``table_name``."""
    schema = arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write each input table as three Parquet files; those missing from ``tables`` are empty."""
    for name in SCHEMAS:
        path = output_dir / f"{name}.parquet"
        path.mkdir()
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            pq.write_table(build_arrow_table(name, rows), path / f"part-{part}.parquet")
    return str(output_dir)
