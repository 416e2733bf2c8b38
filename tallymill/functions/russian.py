"""Stemming for Russian personal names.

A general-purpose stemmer treats the ``-ов`` of ``Иванов`` as a plural ending and removes it, but
keeps it in ``Иванова``, so the two would never match. These rules remove case endings only.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case endings of adjectives and of surnames that decline like them: Невский, Невская, Ивановым.
_ADJECTIVE_ENDINGS = (
    "ий ый ой ая яя ое ее ие ые ого его ому ему им ым ую юю их ых ими ыми"
)
# Case endings of nouns: Иван, Анна, Сергей, Мария, Игорь, Петрович.
_NOUN_ENDINGS = (
    "а я у ю е ы и й ь ом ем ей ою ею ея ия ии ию ией ием еем ам ям ах ях ами ями"
)

_ENDINGS = "|".join(f"{_ADJECTIVE_ENDINGS} {_NOUN_ENDINGS}".split())
# A base name's final letters can look like a case ending (Вадим, Артем) or begin one (Николая).
# Strip those too so all inflected forms share a stem. At least three letters always remain.
_CASE_ENDING = (
    rf"(?=\S{{1,5}}(?!\S))(?<=[а-я]{{3}})(?:а|им|ем|ам|ом|ах|их)?(?:{_ENDINGS})(?!\S)"
)
# Names with two letters followed by й (Цой) are too short for _CASE_ENDING.
_SHORT_NAME = r"(?<!\S)([^\sаеиоуыэюя][аеоу])(?:й|я|ю|е|ем|и|ям|ями|ях)(?!\S)"
# The last vowel may be dropped (Кравец, Кравца) or become a soft sign or й (Стрелец, Стрельца).
_FLEETING_VOWEL = r"(?<=[а-я]{2})(?:[еьй](?=[цк](?!\S))|о(?=к(?!\S))|е(?=л(?!\S)))"


def stem_names(words: Column) -> Column:
    """Strip case endings from space-separated, lowercase ``words``, normalizing ``ё`` to ``е``."""
    words = F.regexp_replace(
        F.replace(words, F.lit("ё"), F.lit("е")), _SHORT_NAME, "$1й"
    )
    return F.regexp_replace(
        F.regexp_replace(words, _CASE_ENDING, ""), _FLEETING_VOWEL, ""
    )
