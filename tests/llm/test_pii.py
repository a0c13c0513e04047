"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.label_model import estimate_labeler_accuracies, train_classifier
from shelfcast.llm.pii import find_personal_data, redact, train_span_model
from tests.llm.corpora import create_df, sort_rows, random_text, collect_sorted_tuples


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = [
        digit * (position % 2 + 1)
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        14 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_baseline_spans_match_regex_reference(spark):
    rng = random.Random(0)
    parts = [*"@_.- \n😀é+7", "a.b@c.de", "x.y", "1.2.3.4", "256", "00000000001", "+49"]
    parts += ["+1 (555) 010-0000"]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111111",
        "30569309025904",
        "4111-1111-1111-1112",
    ]
    rows = [
        (ix, "".join(rng.choices(parts, k=rng.randint(0, 14)))) for ix in range(1500)
    ]
    rows += [
        (-1, None),
        (None, "a@b.c_d@e.f"),
        (-2, "a@b.cd"),
        (-2, "a@b.cd"),
        (-2, " 1.1.1.1"),
    ]
    actual = [
        (doc_id, [tuple(span[:3]) for span in spans if span.is_base])
        for doc_id, spans in find_personal_data(create_df(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_baseline_spans(text)) for doc_id, text in rows
    )


def test_long_repetitive_text_does_not_overflow_or_hang(spark):
    prefixes = ["a" * 500_000, "1 " * 200_000, "x@" + "y." * 100_000, "Aa " * 100_000]
    prefixes.append("1.1.1.1 " * 9999)
    rows = [(ix, f"{prefix}, z@example.com") for ix, prefix in enumerate(prefixes)]
    spans_by_doc_id = dict(find_personal_data(create_df(spark, rows)).collect())
    for doc_id, text in rows:
        assert tuple(spans_by_doc_id[doc_id][-1]) == (
            "email",
            len(text) - 13,
            len(text),
            True,
        )
    assert len(spans_by_doc_id[4]) == 10_000


def test_classifier_adds_spans_supported_by_labeler_votes(spark):
    expected = {
        "Dear John Smith, write to jo@example.com.": "Dear [NAME], write to [EMAIL].",
        "Call (212) 555-0187 or +1 212 555 0187": "Call [TELEPHONE] or [PHONE]",
        "my card 4111 1111 1111 1112 was declined": "my card [ACCOUNT] was declined",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "é😀 SSN: 123-45-6789 lives at 12 Example Street": "é😀 SSN: [SSN] lives at [ADDRESS]",
        "mail jo [at] example [dot] com": "mail [MAILBOX]",
    }
    clean_texts = [
        "commit 0123456789abcdef0123456789abcdef",
        "order 9000000000000002 of 2024",
        "",
        None,
    ]
    clean_texts += ["the Great Barrier Reef has 12 Coral Types", random_text(1, 500)]
    docs_df = create_df(spark, list(enumerate([*expected, *clean_texts])))
    redacted_df = redact(docs_df, train_span_model(create_df(spark, [])))
    assert redacted_df.dtypes == docs_df.dtypes
    assert dict(collect_sorted_tuples(redacted_df, "doc_id", "text")) == dict(
        enumerate([*expected.values(), *clean_texts])
    )


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.85, 0.7, 0.6]
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, _ = estimate_labeler_accuracies(
        patterns, counts, np.zeros(len(counts), bool)
    )
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_classifier_uses_learned_feature_when_labelers_abstain():
    design_matrix = np.array(
        [[1, 1, 1], [-1, 1, 0], [0, 1, 1], [0, 1, 0]]
    )  # Columns: vote, intercept, feature
    probabilities = np.array([0.8, 0.2, 0.5, 0.5])
    weights = train_classifier(
        design_matrix, np.full(4, 100), probabilities, np.array([0.8])
    )
    assert list(design_matrix @ weights > 0) == [True, False, True, False]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_df(spark, [])).collect() == []


def test_query_counts_and_hashes_baseline_spans(spark, sample_shop):
    texts = dict(
        collect_sorted_tuples(
            queries.table(spark, sample_shop, "documents"), "doc_id", "text"
        )
    )
    actual = queries.personal_data(spark, sample_shop).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        baseline_spans = find_baseline_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in baseline_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in baseline_spans)
            for kind in BASELINE_DETECTORS
        ]
        assert row.base_sha256 == sha256(",".join(serialized).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in BASELINE_DETECTORS
        ] == serialized
