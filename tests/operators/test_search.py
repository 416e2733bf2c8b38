import pytest

from tallymill.operators.search import search_russian_names, search_words
from tests.support import assert_same_rows

# These names are synthetic test data.
NAMES = [
    "ИВАНОВ Пётр",
    "Иванова Анна",
    "Ли-Иванов И. О.",
    "Иванович Иван",
    "Иванов2",
    "",
    None,
]


@pytest.fixture
def names(frame):
    return frame([(name,) for name in NAMES], "name string")


def test_word_search_matches_whole_words_case_insensitively(names):
    assert_same_rows(
        search_words(names, "name", "иванов, нет"), [(NAMES[0],), (NAMES[2],)]
    )


def test_russian_search_matches_inflected_forms_and_ignores_stop_words(names):
    matches_df = search_russian_names(names, "name", "о Петре и Ивановых")
    assert_same_rows(matches_df, [(NAMES[0], 2), (NAMES[1], 1), (NAMES[2], 1)])


def test_search_without_terms_returns_no_rows(names):
    assert search_words(names, "name", " - ").isEmpty()
    assert search_russian_names(names, "name", "и о").isEmpty()


def test_russian_search_handles_short_surnames_and_fleeting_vowels(frame):
    expected = ["Кравец", "Цой", "Цоем", "Стрелец", "Волчок", "Орёл", "Коломиец"]
    names_df = frame(list(zip([*expected, "Кравцов", "Цо", "Орлов"])), "name string")
    matches_df = search_russian_names(
        names_df, "name", "о Кравце и Цое, Стрельце, Волчке, Орле, Коломийце"
    )
    assert_same_rows(matches_df.select("name"), list(zip(expected)))
