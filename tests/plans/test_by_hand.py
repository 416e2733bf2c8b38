"""Check reports against hand-calculated results on a small synthetic dataset."""

import datetime

import pytest

from tallymill.plans.logs import queries as logs
from tallymill.plans.markets import queries as markets
from tallymill.plans.staff import queries as staff
from tallymill.plans.walls import queries as walls
from tests.awkward_tables import GROUP, NEW, OLD, log_line, write_tables
from tests.support import assert_same_rows

WORDS = "word " * 25 + "abc " * 60 + "Word a\nword"


def item(post_id, text, comments, likes, reposts, post_type="post"):
    counters = {"comments": comments, "likes": likes, "reposts": reposts}
    fields = {
        "id": post_id,
        "owner_id": 7,
        "date": post_id,
        "post_type": post_type,
        "text": text,
    }
    return fields | {name: {"count": count} for name, count in counters.items()}


def at(second):
    return datetime.datetime(1970, 1, 1, second=second)


def make_position_records(*positions):
    return [{"position": position} for position in positions]


FIRST = item(1, WORDS, 5, 1, 2)
GROWN = item(1, WORDS, 5, 3, 6)
COPY = item(2, "b", 9, None, 6, "copy")
TABLES = {
    "wall_dumps": [
        (f"a-{OLD}/walls/wall_owner_id_7.json", 2, None, [GROUP, {}], [FIRST, COPY]),
        (f"a-{NEW}/walls/wall_owner_id_7.json", 2, None, [GROUP], [GROWN, GROWN]),
        (
            f"a-{NEW}/walls/wall_owner_id_8.json",
            1,
            None,
            [],
            [item(3, "no group", 99, 99, 99)],
        ),
    ],
    "teachers": [
        (1, "A", make_position_records("b", "b", "a")),
        (1, "A", make_position_records("a")),
        (2, "B", [*make_position_records("b"), None]),
    ],
    "courses": [(1, None, "x"), (1, None, "x"), (None, None, "y"), (3, None, "z")],
    "teacher_mentions": [
        (1, "с Жилавцем и Тумреновым"),
        (2, "Жилавец"),
        (3, "Жилавецкой"),
        (4, None),
    ],
    "hub_logs": [
        ("d", None, log_line(1, "late"), "b", None),
        ("d", None, log_line(1, "z"), "b", "1"),
        ("d", None, log_line(1, "y"), "a", "1"),
        ("e", None, "", "a", "0"),
    ],
    "option_quotes": [
        {"option_symbol": "X", "date": "01/01/2017", "expiration": "01/15/2017"},
        {"option_symbol": "Y", "date": "02/30/2017", "expiration": "03/15/2017"},
    ],
}
EXPECTED = {
    walls.top_posts: [
        ("comments", 1, at(2), "b", 9, None, 6),
        ("comments", 2, at(1), WORDS, 5, 3, 6),
        ("comments", 3, at(1), WORDS, 5, 1, 2),
        ("likes", 1, at(1), WORDS, 5, 3, 6),
        ("likes", 2, at(1), WORDS, 5, 1, 2),
        ("reposts", 1, at(1), WORDS, 5, 3, 6),
        ("reposts", 2, at(2), "b", 9, None, 6),
        ("reposts", 3, at(1), WORDS, 5, 1, 2),
    ],
    walls.engagement_series: [
        (1, at(1), 1, 2, 5),
        (2, at(1), 3, 6, 5),
        (3, at(2), None, 6, 9),
    ],
    walls.engagement_correlation: [("reposts", 2, 1.0), ("comments", 2, None)],
    walls.word_frequencies: [("word", 50)],
    walls.wall_value_counts: [
        ("items_owner_id", "7", 6),
        ("items_post_type", "post", 4),
        ("items_post_type", "copy", 2),
        ("items_id", "1", 4),
        ("items_id", "2", 2),
        ("groups_screen_name", "123", 4),
        ("groups_screen_name", None, 2),
    ],
    walls.latest_member_posts: [("a", at(1), WORDS, 5, 3, 6)],
    staff.position_counts: [("b", 3, 1), ("a", 2, 2), (None, 1, 3)],
    staff.position_course_load: [("a", 1, 1, 2), ("b", 2, 1, 2), (None, 1, 0, 0)],
    staff.teacher_mention_search: [
        (1, "с Жилавцем и Тумреновым", 2),
        (2, "Жилавец", 1),
    ],
    logs.profile_log_columns: [
        ("date", 4, 2, "d", 3),
        ("kubernetes", 0, 0, None, None),
        ("log", 4, 4, "", 1),
        ("stream", 4, 2, "a", 2),
        ("time", 3, 2, "1", 2),
    ],
    logs.event_code_examples: [("1", 1, "y", 3), ("1", 2, "z", 3), ("", 1, "", 1)],
    markets.option_calendar_features: [
        ("X", datetime.date(2017, 1, 1), 2017, 1, 1, 1, 2.0),
        ("Y", None, None, None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_hand_calculated_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


def test_post_search_matches_both_post_and_group(spark, folder):
    matches_df = walls.wall_post_search(spark, folder).select(
        "groups_name", "items_id", "items_text"
    )
    assert_same_rows(matches_df, [(GROUP["name"], 2, "b")])
