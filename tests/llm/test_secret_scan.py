"""Tests for secret detection and redaction. All passwords, tokens and keys are synthetic."""

from __future__ import annotations

import math
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coplay.llm import queries
from coplay.llm.guess_cost import SEGMENT_BITS, GuessCostEstimator, character_bits
from coplay.llm.secret_scan import (
    COMMON_WORDS,
    SECRET_KINDS,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    hash_spans,
    make_documents_df,
    parse_spans,
    assign_doc_ids,
    write_source_tables,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, rows

GUESSER = GuessCostEstimator(COMMON_WORDS)
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def test_rule_spans_match_reference_regexes_and_are_all_retained(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "PassWord",
        "api_key",
        "APIKEY",
        "token",
        "secret",
        "=",
        " : ",
        '"',
        "'",
        "AKIA",
        "ABCD1234",
    ]
    fragments += ["0123456789ab", "0123456789ab", "xy", "é😀", " ", "\n", "!"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
    ]
    records = with_edge_case_rows(
        assign_doc_ids(
            [
                *random_texts,
                "token=" + "f" * 30_000,
                "secret: abcdef\n" * 1_500,
                "pass=" * 3_000,
            ]
        )
    )
    source_dir = write_source_tables(
        tmp_path, documents=make_documents_df(spark, records, clashing=True)
    )
    actual = queries.secret_spans(spark, source_dir).toArrow()

    reference_spans = {doc_id: find_reference_spans(text) for doc_id, text in records}
    counts = {
        doc_id: [sum(span[0] == kind for span in spans) for kind in SECRET_KINDS]
        for doc_id, spans in reference_spans.items()
    }
    assert all(map(any, zip(*counts.values(), strict=True)))
    expected = [
        (doc_id, *counts[doc_id], hash_spans(reference_spans[doc_id], SECRET_KINDS))
        for doc_id, _ in records
    ]
    assert_same_rows(actual.drop_columns("spans"), expected)
    assert all(
        set(reference_spans[doc_id]) <= set(parse_spans(spans))
        for doc_id, spans in rows(actual, "doc_id", "spans")
    )


def test_redacts_high_entropy_values_and_keeps_guessable_ones(spark):
    expected_redactions = {
        "😀 pwd: Xk7#pq2!vL and more": "😀 pwd: [SECRET] and more",
        "The password is t9$Kw_31zQ.": "The password is [SECRET].",
        "postgres://app:Zr8!mq4Tb@db.example.com/x": "postgres://app:[SECRET]@db.example.com/x",
        "Authorization: Bearer eyJhbGciOi.J9xQ2w": "Authorization: Bearer [SECRET]",
        'passphrase = "zebu fjord 81 quartz"': 'passphrase = "[SECRET]"',
        "run --password uW3k9zPq now": "run --password [SECRET] now",
        "password=abcdef!Zq81# next": "password=[SECRET] next",
    }
    unchanged_texts = [
        "pwd: changeme, pass = qwerty123, auth: xxxxxxxxxxxx",
        "The password is incorrect. Basic authentication is on.",
        "pwd: ${DATABASE_PASSWORD} and http://example.com:8080/x",
        # Words from the corpus vocabulary have a low guess cost.
        "The secret is quizzaciously " + "quizzaciously " * 20,
        "",
        None,
    ]
    docs_df = make_documents_df(
        spark, assign_doc_ids([*expected_redactions, *unchanged_texts]), clashing=True
    )
    redacted = redact_secrets(docs_df).toArrow()
    assert rows(redacted, "doc_id", "text") == assign_doc_ids(
        [*expected_redactions.values(), *unchanged_texts]
    )
    assert_same_rows(redacted.drop_columns("text"), docs_df.drop("text"))


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("password", "guesses"),
    [
        ("password", 1),
        ("Admin", 4 * 2),
        ("p@ssw0rd", 2 * 2),
        ("1987", 200),
        ("24.12.1987", 200 * 366 * 4),
        ("zzzzzzzz", 26 * 8),
        ("adminadminadmin", 4 * 3),
        ("sdfghjk", 45 * 7 * 6),
        ("mnopqrs", 26 * 6),
        ("admin1987", 4 * 4 * 200),
        ("xq7", 26 * 26 * 10),
    ],
)
def test_guess_cost_matches_pattern_search_space(password, guesses):
    assert GUESSER.bits(password) == pytest.approx(math.log2(guesses))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(["Admin", "r00t", "1999", "asdf", "zz", "abc", "Q", "é", "7"]),
        min_size=1,
        max_size=5,
    )
)
def test_guess_cost_uses_minimum_cost_segmentation(parts):
    password = "".join(parts)
    brute_force_segments = [
        (start, end, sum(map(character_bits, password[start:end])))
        for end in range(len(password) + 1)
        for start in range(end)
    ]
    segments = [*GUESSER.segments(password), *brute_force_segments]

    @cache
    def min_suffix_bits(position: int) -> float:
        return min(
            (
                SEGMENT_BITS + bits + min_suffix_bits(end)
                for start, end, bits in segments
                if start == position
            ),
            default=0,
        )

    assert GUESSER.bits(password) == pytest.approx(min_suffix_bits(0) - SEGMENT_BITS)
