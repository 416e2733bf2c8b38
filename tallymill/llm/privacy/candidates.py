"""Generate candidate PII spans and extract their format and context features.

Patterns are possessive and anchored at the start of a run, so they match in linear time and do not
overflow the stack on very long runs of letters or digits.
"""

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.llm.arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone")

# Context keywords that precede each kind of PII, and those that precede non-PII numbers.
PII_CUES = {
    "email": ("mail", "email", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "client", "address", "login"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "version",
    "isbn",
    "serial",
    "total",
    "tracking",
    "item",
    "date",
)

_CONTEXT_CHARACTERS = 24
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a short digit string, a multiple of 10 for a valid card number."""
    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0),
        lambda digit, i: digit.cast("int") * (1 + i % 2),
    )
    return F.aggregate(
        terms, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
    )


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from ``value``."""
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    digits = extract_digits(value)
    return F.when(
        F.length(digits).between(13, 19), luhn_sum(digits) % 10 == 0
    ).otherwise(False)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(9, 15)


class CandidateGenerator(NamedTuple):
    """A rule whose candidates are the leftmost, non-overlapping matches of ``pattern``.

    Matches that pass ``validate`` are marked ``certain``; the model classifies the rest. As a
    prefilter, text is searched only if it contains one of ``needles``, or a digit if ``needles`` is
    empty. Every match satisfies this prefilter.
    """

    kind: str
    pattern: str
    validate: Callable[[Column], Column] = lambda _: F.lit(False)
    needles: tuple[str, ...] = ()


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        lambda _: F.lit(True),
        ("@",),
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, ("+",)),
    # Email addresses obfuscated to hide them from crawlers.
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?: ?(?:\[at\]|\(at\)) ?| @ | at (?={_DOMAIN_LABEL} dot )){_DOMAIN_LABEL}"
        rf"(?:(?: ?[\[(]dot[\])] ?| dot |\.){_DOMAIN_LABEL})++",
        needles=("[at]", "(at)", " @ ", " dot "),
    ),
    # IPv6 addresses. Also matches times of day.
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?!\w)",
        needles=(":",),
    ),
    # Card numbers with standard digit grouping, even when adjacent to other numbers.
    CandidateGenerator(
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
        r"(?![0-9])",
    ),
    # Phone numbers with an optional country code. Also matches dates and amounts.
    CandidateGenerator(
        "phone",
        r"(?=[+(0-9])(?<![0-9])(?:\+[0-9]{1,3}[ .-])?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)"
        r"[0-9]{2,4}[ .-]?[0-9]{2,4}(?:[ .-][0-9]{2}){0,2}(?![0-9])",
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return all candidates as (kind, start, end, certain, features), with code point offsets."""

    def find_all_matches(bound_text: Column, has_digit: Column) -> Column:
        match_arrays = (
            _find_matches(bound_text, has_digit, i)
            for i in range(len(CANDIDATE_GENERATORS))
        )
        return F.flatten(F.array_compact(F.array(*match_arrays)))

    def to_candidate(match: Column) -> Column:
        span_fields = (
            match[name].alias(name) for name in ("kind", "start", "end", "certain")
        )
        return F.struct(*span_fields, _extract_features(match).alias("features"))

    matches = let(
        text,
        lambda bound_text: let(
            bound_text.rlike("[0-9]"),
            lambda has_digit: find_all_matches(bound_text, has_digit),
        ),
    )
    return F.transform(matches, to_candidate)


def _find_matches(text: Column, has_digit: Column, generator_index: int) -> Column:
    """Return one generator's matches with their offsets and context, or null if there are none."""
    generator = CANDIDATE_GENERATORS[generator_index]

    def build_matches(values: Column, gaps: Column) -> Column:
        end_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(end_deltas, operator.add),
            lambda end, i: F.struct(
                F.lit(generator_index).alias("generator"),
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                generator.validate(values[i]).alias("certain"),
                values[i].alias("value"),
                F.substring(gaps[i], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARACTERS).alias("after"),
            ),
        )

    def build_matches_or_null(values: Column) -> Column:
        gaps = F.split(text, generator.pattern)
        return F.when(
            F.size(values) > 0,
            let(gaps, lambda bound_gaps: build_matches(values, bound_gaps)),
        )

    may_match = reduce(
        operator.or_, map(text.contains, generator.needles or ()), F.lit(False)
    )
    values = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
    return F.when(
        may_match if generator.needles else has_digit,
        let(values, build_matches_or_null),
    )


def _extract_features(match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def is_preceded_by(cues: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iU)\b(?:{'|'.join(cues)})\b")

    cue_conditions = (
        (match["kind"] == kind) & is_preceded_by(cues)
        for kind, cues in PII_CUES.items()
    )
    format_features = [
        match["generator"],
        F.length(value),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[0-9]", "[0-9]+", "[A-Za-z]")
        ),
        *(
            F.regexp_count(value, F.lit(f"[{chars}]"))
            for chars in (" ", "-", ".", ":", "(+")
        ),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        F.ascii(extract_digits(value)),
        _is_card(value),
    ]
    context_features = [
        before.rlike(r"[\w./=#-]\z"),
        after.rlike(r"^[./-]?\w"),
        before.rlike(r"[0-9][ .-]\z"),
        after.rlike(r"^[ .-][0-9]"),
        reduce(operator.or_, cue_conditions),
        is_preceded_by(NON_PII_CUES),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )
