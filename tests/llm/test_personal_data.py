"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from coplay.llm import queries
from coplay.llm.boosting import fit_boosted_trees, threshold_for_precision
from coplay.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    redact_personal_data,
    train_span_model,
)
from coplay.llm.personal_data_examples import generate_labeled_examples
from coplay.operators.relational import create_local_dataframe
from tests.llm.support import (
    hash_spans,
    make_documents_df,
    parse_spans,
    assign_doc_ids,
    write_source_tables,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_query_plan, rows


def is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", found))]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 10 <= len(re.findall("[0-9]", found)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in (
            re.finditer(pattern, text) if re.search("[@0-9]", text or "") else ()
        )
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_labeled_examples(spark))


def test_rule_spans_match_reference_regexes_and_are_all_retained(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        "x",
        ".",
        "-",
        "+",
        " ",
        "é😀",
        "1.2.3",
        ".4",
        "256",
        "0007",
        "(",
        "\n",
        "_",
        "%",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (415) 555-0100",
        "378282246310005",
        "+378282246310005",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)
    ]
    pathological_texts = [
        "a@b.c_d@e.f",
        "7" * 20_000,
        "1 " * 10_000,
        "a@" + "b." * 10_000,
        "10.0.0.1, " * 1_500,
    ]
    records = with_edge_case_rows(assign_doc_ids([*random_texts, *pathological_texts]))
    source_dir = write_source_tables(
        tmp_path, documents=make_documents_df(spark, records, clashing=True)
    )
    report_df = queries.personal_data_spans(spark, source_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(report_df))

    actual = report_df.toArrow()
    reference_spans = {doc_id: find_reference_spans(text) for doc_id, text in records}
    counts = {
        doc_id: [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        for doc_id, spans in reference_spans.items()
    }
    expected = [
        (doc_id, *counts[doc_id], hash_spans(reference_spans[doc_id], PII_KINDS))
        for doc_id, _ in records
    ]
    assert_same_rows(actual.drop_columns("spans"), expected)
    for doc_id, serialized_spans in rows(actual, "doc_id", "spans"):
        spans = parse_spans(serialized_spans)
        assert set(reference_spans[doc_id]) <= set(spans) and len(set(spans)) == len(
            spans
        )
        assert spans == sorted(
            spans, key=lambda span: (span[1], PII_KINDS.index(span[0]))
        )


def test_model_has_high_precision_and_recall_on_held_out_examples(spark, model):
    examples_df = generate_labeled_examples(spark, 1500, seed=99).withColumnRenamed(
        "spans", "truth"
    )
    results = find_personal_data(examples_df, model).collect()
    recall_hits = [
        any(s.start <= t.start and t.end <= s.end for s in row.spans)
        for row in results
        for t in row.truth
    ]
    precision_hits = [
        bool(row.truth) for row in results for span in row.spans if not span.by_rule
    ]
    assert (
        np.mean(recall_hits) > 0.9
        and len(precision_hits) > 400
        and np.mean(precision_hits) > 0.97
    )


def test_redaction_uses_context_to_mask_only_pii(spark, model):
    expected_redactions = {
        "😀 é jo.doe@example.com, 10.0.0.7": "😀 é [EMAIL], [IP]",
        "Write to jo [at] example [dot] org today.": "Write to [EMAIL] today.",
        "Seen from 2001:db8::8a2e:370:7334 twice": "Seen from [IP] twice",
        "Ring (415) 555-0132 or +44 20 7946 0958.": "Ring [PHONE] or [PHONE].",
        "Her phone is 4155550132": "Her phone is [PHONE]",
        "Paid by Visa 4111 1111 1111 1112": "Paid by Visa [CARD]",
        # Adjacent values merge into one regex match and fail every strict rule except the IP address rule.
        "and +1 (415) 555-0132 4111111111111111 too": "and [PHONE] [CARD] too",
        "4111111111111111 10.0.0.7": "[CARD] [IP]",
        "+378282246310005 overlaps": "[PHONE] overlaps",
    }
    unchanged_texts = [
        "Her order is 4155550132",
        "Batch 4111111111111112 shipped",
        "On 2021-03-04 at 12:30:45, 1.250.000 people looked at this. It cost $1234567.89.",
        "ISBN 978-3-16-148410-0, version 10.0.19041.1, pi is 3.14159265",
        "",
        None,
    ]
    docs_df = make_documents_df(
        spark, assign_doc_ids([*expected_redactions, *unchanged_texts]), clashing=True
    )
    redacted = redact_personal_data(docs_df, model).toArrow()
    assert rows(redacted, "doc_id", "text") == assign_doc_ids(
        [*expected_redactions.values(), *unchanged_texts]
    )
    assert_same_rows(redacted.drop_columns("text"), docs_df.drop("text"))


def test_boosted_trees_learn_interaction_are_calibrated_and_match_sql_scoring(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(9000, 2))
    true_probabilities = np.where(
        (features[:, 0] > 0.3) == (features[:, 1] > -0.2), 0.9, 0.2
    )
    labels = rng.random(9000) < true_probabilities
    trees = fit_boosted_trees(
        ["a", "b"], features[:6000], labels[:6000], n_trees=15, depth=2
    )
    trees = trees.calibrated(features[6000:], labels[6000:])
    assert np.abs(trees.probabilities(features) - true_probabilities).mean() < 0.06
    features_df = create_local_dataframe(
        spark, features[:50].tolist(), "a double, b double"
    )
    assert [
        row[0] for row in features_df.selectExpr(trees.sql()).collect()
    ] == pytest.approx(trees.log_odds(features[:50]))


def test_selects_lowest_threshold_meeting_target_precision():
    probabilities = np.array([0.4, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([1, 0, 1, 1, 1])
    assert [
        threshold_for_precision(probabilities, labels, target) for target in (0.7, 0.9)
    ] == [0.5, 0.7]
