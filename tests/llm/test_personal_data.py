"""Test PII sanitisation. All addresses, numbers and diagnoses are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeloom.llm.personal_data import DisclosurePolicy, sanitise
from routeloom.llm.personal_data.identifiers import find_identifiers
from routeloom.llm.support import frames
from tests.llm.support import table, with_colliding_columns
from tests.support.comparing import collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+ (0é٣",
    "@b.c",
    "10.0.",
    "255",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
]
# Make ordinary words frequent enough to stay below the disclosure threshold.
FILLER = ["write to the doctor in zeal or call about the cure"] * 60


def reference_identifiers(text: str) -> list[tuple[int, int, str]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture
def sanitised(spark):
    def sanitise_texts(texts, **policy_options):
        sanitised_df = sanitise(
            table(spark, enumerate(texts + FILLER)), DisclosurePolicy(**policy_options)
        )
        sanitised_texts = [
            text
            for _, text in collect_sorted_tuples(sanitised_df, "doc_id", "sanitised")
        ]
        assert sanitised_texts[len(texts) :] == FILLER
        return sanitised_texts[: len(texts)]

    return sanitise_texts


@settings(max_examples=3_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    assert [mention[:3] for mention in find_identifiers(text)] == reference_identifiers(
        text
    )


def test_long_character_runs_avoid_quadratic_runtime():
    text = "a" * 500_000 + "@ " + "7" * 500_000 + ".1.1.1 " + "0" * 9_000 + "1.2.3.4"
    assert [mention.kind for mention in find_identifiers(text)] == ["ip"]


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_quasi_identifiers_are_generalised_when_safe_and_otherwise_redacted(
    sanitised, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    texts = [
        "write to Quorble in Zeandale: q@mail.example",
        "call Q@MAIL.example about the doctor, quorble",
    ]
    assert sanitised(texts) == [
        "write to [TERM] in Zea*: [EMAIL]",
        "call [EMAIL] about the doctor, [TERM]",
    ]


@pytest.mark.parametrize(
    ("max_disclosure", "expected"), [(0.66, "[TERM] [IP]"), (0.67, "vexil [IP]")]
)
def test_disclosure_is_fraction_of_entity_information_revealed_by_term(
    sanitised, max_disclosure, expected
):
    # The address occurs in 1 of 64 texts (6 bits). The term narrows that to 1 of 4, disclosing 4 of the 6 bits.
    texts = ["vexil 192.0.2.7", *["vexil"] * 3]
    assert sanitised(texts, max_disclosure=max_disclosure) == [expected, *["vexil"] * 3]


def test_only_terms_in_context_window_are_redacted_throughout_document(sanitised):
    texts = ["far quorble to the quorble 192.0.2.7"]
    assert sanitised(texts, context_words=2) == ["far [TERM] to the [TERM] [IP]"]


def test_duplicate_texts_count_once_towards_min_texts(sanitised):
    texts = [*["quorble vexil 192.0.2.7"] * 2, "vexil 192.0.2.07"]
    assert sanitised(texts, min_texts=2) == [
        *["quorble [TERM] [IP]"] * 2,
        "[TERM] [IP]",
    ]


def test_redacts_protected_words_and_associated_terms(sanitised):
    texts = ["the cure: glumazine, in Snorkitis"]
    assert sanitised(texts, protected_words=frozenset({"snorkitis"})) == [
        "the cure: [TERM], in [PROTECTED]"
    ]


def test_handles_edge_case_rows_and_overlapping_spans(spark):
    long_text = "the " * 200_000
    rows = [
        (None, None),
        (1, ""),
        (2, "😀 192.0.2.7@a.test"),
        (2, "😀 192.0.2.7@a.test"),
        (3, f"{long_text}+1 555 010 0199"),
    ]
    docs = with_colliding_columns(
        table(spark, [*rows, *enumerate(FILLER, 10)]), "spans", "entity", "term"
    )
    sanitised_df = (
        sanitise(docs).filter("doc_id IS NULL OR doc_id < 10").orderBy("doc_id")
    )
    assert [
        tuple(row)
        for row in sanitised_df.select("spans", "sanitised", "term").collect()
    ] == [
        ([], None, "mine"),
        ([], "", "mine"),
        *[([("email", 2, 18), ("ip", 2, 11)], "😀 [EMAIL]", "mine")] * 2,
        ([("phone", 800_000, 800_015)], f"{long_text}[PHONE]", "mine"),
    ]
