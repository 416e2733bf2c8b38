"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from tallymill.llm import queries
from tallymill.llm.privacy.examples import generate_synthetic_examples
from tallymill.llm.privacy.model import fit_span_model
from tallymill.llm.privacy.redaction import find_pii, redact_pii
from tallymill.sources.records import from_records
from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows, edge_case_texts
from tests.support import assert_same_rows, physical_plan, collect_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_valid_pii_spans(text):
    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        generate_synthetic_examples(
            from_records(spark, edge_case_rows(), DOCUMENTS_SCHEMA)
        )
    )


@pytest.fixture
def redact(frame, model):
    def redact_texts(texts):
        docs_df = frame(list(enumerate(texts)), "doc_id long, text string")
        return [
            text
            for _, text in sorted(
                collect_rows(redact_pii(docs_df.repartition(2), model))
            )
        ]

    return redact_texts


def test_query_matches_brute_force(spark, small_dir, small_texts):
    summary_df = queries.pii_summary(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange|UDF", physical_plan(summary_df))
    actual = {row[0]: row[1:] for row in collect_rows(summary_df)}
    for doc_id, text in small_texts:
        spans = find_valid_pii_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert actual[doc_id] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_rule_based_spans_match_reference_regexes_on_random_text(frame, model):
    rng = random.Random(0)
    fragments = [
        *"ab..@@+-- ()_%é😀\n",
        "1",
        "0",
        "25",
        "256",
        "007",
        "1.2",
        "a@b.c",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "+1 (555) 010-9999",
        "+4111111111111111@a.b",
    ]
    docs_df = frame([(text,) for text in texts], "text string").repartition(4)
    for text, spans in collect_rows(find_pii(docs_df, model)):
        assert sorted(span[:3] for span in spans if span[3]) == sorted(
            find_valid_pii_spans(text)
        ), text


def test_model_detects_additional_spans_by_format_and_context(redact):
    cases = {
        "ask jo.doe [at] example [dot] org today": "ask [EMAIL] today",
        "seen from 2001:db8:85a3::8a2e:7334 twice": "seen from [IP] twice",
        "try (555) 010-4477 after lunch": "try [PHONE] after lunch",
        "please call 5550104477 soon": "please call [PHONE] soon",
        "or +1 (555) 010-3296 4111111111111111 then": "or [PHONE] [CARD] then",
    }
    assert redact(cases) == list(cases.values())


def test_does_not_redact_non_pii_numbers(redact):
    texts = [
        "your order 5550104477 is late",
        "on 2021-03-14 at 12:30:45 sharp",
        "Licensed under the Apache License, Version 2.0.",
        "about 120 000 000 people in 1990-2020",
        "build 10.0.19045.300 of commit 0cab398dc11d1a2a11dc6572c8df8bd228c864f3",
    ]
    assert redact(texts) == texts


def test_accuracy_on_held_out_examples(no_documents, model):
    held_out_df = generate_synthetic_examples(no_documents, count=7000).offset(6000)
    true_pos = false_neg = false_pos = 0
    for _, expected, detected in collect_rows(find_pii(held_out_df, model, "found")):
        predicted = {span[:3] for span in detected}
        true_pos = true_pos + len(predicted & set(expected))
        false_neg = false_neg + len(set(expected) - predicted)
        false_pos += not expected and any(not is_certain for *_, is_certain in detected)
    assert (
        true_pos > 400 and false_neg < 0.05 * true_pos and false_pos < 0.05 * true_pos
    )


def test_handles_overlapping_spans_multibyte_characters_and_long_inputs(redact):
    cases = {
        "😀 1.2.3.4@host.example ﻿é 10.0.0.1﻿": "😀 [EMAIL] ﻿é [IP]﻿",
        "7" * 200_000: "7" * 200_000,
        "a" * 200_000 + "@": "a" * 200_000 + "@",
        "a@" + "b." * 50_000 + "c": "[EMAIL]",
        "é a@b.c " * 5000: "é [EMAIL] " * 5000,
    }
    assert redact(cases) == list(cases.values())


def test_redacts_edge_case_rows(awkward, model):
    redacted_df = redact_pii(awkward, model)
    assert redacted_df.columns == awkward.columns
    email = "made.up@mail.example.com"
    expected = [
        (doc_id, text and text.replace(email, "[EMAIL]"))
        for doc_id, text in edge_case_texts()
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_untrained_model_detects_only_rule_based_spans(frame, no_documents):
    untrained_model = fit_span_model(generate_synthetic_examples(no_documents, count=0))
    docs_df = frame([("a@b.c (555) 010-4477",)], "text string")
    assert collect_rows(redact_pii(docs_df, untrained_model)) == [
        ("[EMAIL] (555) 010-4477",)
    ]
    assert collect_rows(find_pii(no_documents, untrained_model)) == []
