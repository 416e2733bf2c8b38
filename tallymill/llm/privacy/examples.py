"""Build annotated examples for an unlabeled corpus by inserting synthetic values into passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import sanitized_text
from tallymill.llm.privacy.candidates import (
    NON_PII_CUES,
    PII_CUES,
    extract_digits,
    luhn_sum,
)
from tallymill.llm.sampling import draw

# Template placeholders: # is a digit, % a hexadecimal digit, ~ a letter and ! a Luhn check digit.
_PII_TEMPLATES = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] ~~~",
        "~~~.~~~~~(at)~~~~~.~~",
        "~~~~~~## at ~~~~ dot ~~~",
        "~.~~~~~~ @ ~~~~~~~.~~~",
    ),
    "ip": (
        "2%%%:%%%:%%%%:%%%%:%%%%:%%%:%%%%:%%%%",
        "2%%%:%%%::%%%%:%%%",
        "fe80::%%%%:%%%%:%%:%%%%",
    ),
    "card": (
        "4##############!",
        "5###.####.####.###!",
        "4### #### #### ###!",
        "37## ###### ####!",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+1 (###) ###-####",
        "+## ## #### ####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/######",
    ),
}
# Templates that count as PII only when preceded by a matching cue.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4### #### #### ####", "5###############"),
    "phone": ("##########", "###-####"),
}
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.20##",
    "19##-20##",
    "1#:3#:4#",
    "20##-0#-2# 1#:2#:5#",
    "### ### ###",
    "## ### ###",
    "#####.##",
    "##.######",
    "######",
    "########",
    "16###########",
    "978-#-###-#####-#",
    "#.#.3###.###",
    "19## 19## 20## 20##",
    "## ## ## ##",
    "%%%%%%a#######b%%%%%%%%",
    "%%f##########%%%%%%%%%%%%",
    "~~~::add",
)
_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
}
_PASSAGE_CHARACTERS = 80


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6000, num_passages: int = 500
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with ground-truth ``spans`` (kind, start, end).

    Each row takes one of ``num_passages`` short passages, sampled from ``docs`` by hash, and
    inserts a PII value or a hard negative in the middle. Some values are preceded by a cue, and
    some are adjacent to another number.
    """
    cases = _build_template_cases()
    midpoint = F.greatest((F.length(sanitized_text()) / 2).cast("int"), F.lit(1))
    passage = F.substring(sanitized_text(), midpoint, _PASSAGE_CHARACTERS).alias(
        "passage"
    )
    sample_df = draw(
        docs.select(F.xxhash64("text").alias("lot"), passage),
        num_passages,
        F.col("lot"),
    )
    passage_pool = sample_df.agg(
        F.sort_array(F.array_append(F.collect_list("passage"), ""))
    ).scalar()
    cases_df = docs.sparkSession.range(count, numPartitions=4).select(
        "id",
        F.split(
            _choose_by_hash(F.split(F.lit("\n".join(cases)), "\n"), "case"), "\t"
        ).alias("case"),
        _choose_by_hash(passage_pool, "passage").alias("passage"),
    )
    kind, template, cues = (F.col("case")[i] for i in range(3))
    half_length = _PASSAGE_CHARACTERS // 2
    cue = F.nullif(_choose_by_hash(F.split(cues, ","), "cue"), F.lit(""))
    cue_prefix = F.concat(cue, _choose_by_hash(F.lit([" ", ": ", " no. "]), "link"))
    parts_df = cases_df.select(
        kind.alias("kind"),
        F.concat(
            F.substring("passage", 1, half_length),
            F.lit(" "),
            F.coalesce(cue_prefix, _adjacent_noise("left", "{} ")),
        ).alias("before"),
        _fill_template(template).alias("value"),
        F.concat(
            _adjacent_noise("right", " {}"),
            F.lit(" "),
            F.substring("passage", half_length + 1, half_length),
        ).alias("after"),
    )
    check_digit = F.pmod(
        -luhn_sum(F.concat(extract_digits(F.col("value")), F.lit("0"))), 10
    )
    value = F.replace("value", F.lit("!"), check_digit.cast("string"))
    start = F.length("before")
    inserted_span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts_df.select(
        F.concat("before", value, "after").alias("text"),
        F.filter(F.array(inserted_span), lambda span: span["kind"] != "").alias(
            "spans"
        ),
    )


def _build_template_cases() -> list[str]:
    """Return tab-separated lines of kind (empty for non-PII), template and possible cues."""
    cases = [
        ("", template, cues)
        for template in _NON_PII_TEMPLATES
        for cues in ((), NON_PII_CUES)
    ]
    for kind, cues in PII_CUES.items():
        cases += [
            (kind, template, case_cues)
            for template in _PII_TEMPLATES[kind]
            for case_cues in ((), (), cues)
        ]
        for template in _AMBIGUOUS_TEMPLATES.get(kind, ()):
            cases += [
                (kind, template, cues),
                ("", template, ()),
                ("", template, NON_PII_CUES),
            ]
    return [
        "\t".join([kind, template, ",".join(cues)]) for kind, template, cues in cases
    ]


def _choose_by_hash(options: Column, salt: str) -> Column:
    return options[F.pmod(F.hash("id", F.lit(salt)), F.size(options))]


def _adjacent_noise(side: str, fmt: str) -> Column:
    """Return an empty string or, occasionally, a number that obscures the value's boundary."""
    return _choose_by_hash(
        F.lit(["", "", "", "", fmt.format("7"), fmt.format("1.5")]), side
    )


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, i: Column) -> Column:
        replacements = (
            F.when(
                char == placeholder,
                F.substring(
                    F.lit(alphabet), F.pmod(F.hash("id", i), len(alphabet)) + 1, 1
                ),
            )
            for placeholder, alphabet in _ALPHABETS.items()
        )
        return F.coalesce(*replacements, char)

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")
