"""Tests for PII masking and correlated-term redaction. All personal data here is synthetic."""

import math
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_tuples
from tests.llm.corpora import (
    collect_row_counts,
    make_docs_df,
    assign_doc_ids,
    make_edge_case_rows,
    prose,
    read_document_rows,
)
from tillcast.llm import pii
from tillcast.llm.identifiers import IDENTIFIER_PATTERNS, find_spans, build_name_pattern
from tillcast.llm.pii import PrivacyPolicy, sanitize
from tillcast.llm.queries import personal_data

TEXT_FRAGMENTS = [
    *"a.@-_+ (1",
    "0",
    "255",
    "256",
    "1.2.",
    "b.c",
    "4111 1111 ",
    "11111111",
    "+49 30",
    "é",
    "٣",
]


def plain_spans(text: str) -> list[tuple]:
    def digits(value: str) -> list[int]:
        return [int(c) for c in reversed(value) if c.isdigit()]

    def passes_luhn(value: str) -> bool:
        doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
        return (
            sum(doubled[d] if i % 2 else d for i, d in enumerate(digits(value))) % 10
            == 0
        )

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda v: 12 <= len(digits(v)) <= 19 and passes_luhn(v),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    )
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def sanitise_texts(
    spark, texts: list[str], policy: PrivacyPolicy = PrivacyPolicy()
) -> list[str]:
    background_texts = [f"{prose(n, 400)} write to or in near the" for n in range(40)]
    sanitised_df = sanitize(
        make_docs_df(spark, assign_doc_ids(texts + background_texts)), policy
    )
    return [
        text for _, text in collect_tuples(sanitised_df, "doc_id", "text")[: len(texts)]
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_find_spans_matches_reference_regexes(text):
    assert find_spans(pa.array([text]), IDENTIFIER_PATTERNS).get(0, []) == plain_spans(
        text
    )


def test_masks_identifiers_and_leaves_other_rows_unchanged(spark):
    long_runs = f"{'a' * 200_000} {'1' * 200_000}"
    masked_by_text = {
        "😀 a@b.example_c@d.example": "😀 [EMAIL][EMAIL]",
        "10.0.0.255 and 10.0.0.256": "[IP] and 10.0.0.256",
        "4111-1111-1111-1111 or 4111-1111-1111-1112": "[CARD] or 4111-1111-1111-1112",
        "+1 (202) 555-0100, +1 202": "[PHONE], +1 202",
        "root@10.0.0.1!": "[EMAIL]!",
        f"{long_runs} 1.1.1.1 x@y.example": f"{long_runs} [IP] [EMAIL]",
    }
    rows = [
        (doc_id, text) for text in masked_by_text for doc_id in (1, 1, None)
    ] + make_edge_case_rows()
    expected = Counter(
        (doc_id, masked_by_text.get(text, text), "own") for doc_id, text in rows
    )
    sanitised_df = sanitize(make_docs_df(spark, rows), PrivacyPolicy(min_contexts=2))
    assert collect_row_counts(sanitised_df, ["doc_id", "text", "number"]) == expected


def test_generalises_or_removes_terms_that_disclose_an_entity(spark):
    texts = [
        f"Quorvax {prose(n, 3)} write to q@mail.example in 90210 {prose(n, 20)} quorvax"
        for n in range(4)
    ]
    actual = sanitise_texts(
        spark, texts + [f"area {90220 + n}" for n in range(40)] + ["quorvax alone"]
    )
    assert (
        actual[0]
        == f"[REMOVED] {prose(0, 3)} write to [EMAIL] in 902* {prose(0, 20)} [REMOVED]"
    )
    assert actual[-1] == "quorvax alone"


def test_removes_disclosing_term_regardless_of_distance_from_entity(spark):
    texts = [f"Quorvax {prose(n, 3 + 50 * n)} q@mail.example" for n in range(4)]
    expected = [f"[REMOVED] {prose(n, 3 + 50 * n)} [EMAIL]" for n in range(4)]
    assert sanitise_texts(spark, texts) == expected


@pytest.mark.parametrize("common_concepts", [3, pii.COMMON_CONCEPTS])
def test_disclosing_terms_match_brute_force_cooccurrence_counts(
    spark, medium_shop, monkeypatch, common_concepts
):
    monkeypatch.setattr(pii, "COMMON_CONCEPTS", common_concepts)
    normalisers = {
        identifier.kind: identifier.canonical for identifier in IDENTIFIER_PATTERNS
    }
    texts = [text for _, text in read_document_rows(medium_shop)]
    terms = [{term.lower() for term in re.findall(r"[^\W_]+", text)} for text in texts]
    entities = [
        {normalisers[k](text[a:b]) for k, a, b in plain_spans(text)} for text in texts
    ]
    term_counts = Counter(term for doc_terms in terms for term in doc_terms)
    entity_counts = Counter(
        entity for doc_entities in entities for entity in doc_entities
    )
    pair_counts = Counter(
        (e, t) for es, ts in zip(entities, terms) for e in es for t in ts
    )

    def is_disclosing(entity: str, term: str) -> bool:
        information_content = math.log(len(texts) / entity_counts[entity])
        pmi = (
            math.log(pair_counts[entity, term] / term_counts[term])
            + information_content
        )
        return pmi >= 0.9 * information_content

    expected = {
        (n, *term.span())
        for n, (text, spans) in enumerate(zip(texts, map(plain_spans, texts)))
        for term in re.finditer(r"[^\W_]+", text)
        if any(is_disclosing(entity, term[0].lower()) for entity in entities[n])
        and not any(
            start < term.end() and term.start() < end for _, start, end in spans
        )
    }
    rows = sanitize(make_docs_df(spark, list(enumerate(texts)))).collect()
    actual = {
        (row.doc_id, s.start, s.end)
        for row in rows
        for s in row.spans
        if s.kind == "term"
    }
    assert actual == expected != set()


def test_duplicate_contexts_count_once_towards_min_contexts(spark):
    duplicates = ["the quorvax q@mail.example"] * 9
    assert set(sanitise_texts(spark, duplicates)) == {"the [REMOVED] [EMAIL]"}
    assert set(sanitise_texts(spark, duplicates, PrivacyPolicy(min_contexts=2))) == {
        "the quorvax [EMAIL]"
    }


def test_selects_first_generalisation_below_disclosure_threshold(spark):
    taxonomy = {"zorbitol": "antizorbic", "antizorbic": "drug", "aspirin": "drug"}
    texts = (
        [f"{prose(n, 2)} Zorb Fever zorbitol" for n in range(3)]
        + ["aspirin"] * 30
        + ["zorbitol"] * 2
    )
    patterns = [build_name_pattern("illness", ["zorb fever"])]
    strict_policy = PrivacyPolicy(patterns, max_disclosure=0.7, taxonomy=taxonomy)
    assert (
        sanitise_texts(spark, texts, strict_policy)[0]
        == f"{prose(0, 2)} [ILLNESS] drug"
    )
    lenient_policy = PrivacyPolicy(patterns, max_disclosure=0.9, taxonomy=taxonomy)
    assert (
        sanitise_texts(spark, texts, lenient_policy)[0]
        == f"{prose(0, 2)} [ILLNESS] zorbitol"
    )


def test_rejects_cyclic_taxonomy():
    with pytest.raises(ValueError, match="cycle"):
        PrivacyPolicy(taxonomy={"a": "b", "b": "a"}).generalisations(pa.array(["a"]))


def test_report_counts_and_hashes_identifier_spans(spark, medium_shop):
    report = {row.doc_id: row for row in personal_data(spark, medium_shop).collect()}
    for doc_id, text in read_document_rows(medium_shop):
        spans, row = (
            [f"{kind}:{start}:{end}" for kind, start, end in plain_spans(text)],
            report[doc_id],
        )
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert [
            span for span in row.spans.split(",") if span and "term" not in span
        ] == spans


def test_empty_input_returns_no_rows(spark):
    assert sanitize(make_docs_df(spark, [])).collect() == []
