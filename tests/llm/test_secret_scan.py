"""Test the indexed secret scan against Python's `re` module. All credentials here are fake test data."""

import hashlib
import re
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import queries
from gustline.llm.frames import stored
from gustline.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from gustline.llm.trigram_index import build_index, search_index
from gustline.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_fixture_rows,
    in_order,
    generate_text,
)
from tests.support import get_fixture_folder, physical_plan

ACCESS_KEY = "AKIA" + "MADEUP" * 3
TEXTS_WITH_SECRETS = (
    f"😀 é {ACCESS_KEY} AKIA123 AKIAAKIA0123456789 {'ab12' * 4} {'ab12' * 3}abc",
    "PassWord\" = 'not/a+real_one.=' api_key:short APIKEY=0123456789abcdef0123",
    "token=secret: swallowed-by-the-first-match ſecret=not-an-ascii-name-at-all",
    "x" * 1021 + ACCESS_KEY + " " * 1001 + "passwd=across-two-stretches",
    "-----BEGIN TEST PRIVATE KEY-----\nTWFkZSB1cA==\n-----END TEST PRIVATE KEY----- eyJmadeupxx.eyJmadeupxx.madeupxxx",
    f"ghp_{'X' * 36} xoxb-made-up-token Authorization: Bearer made.up.for.the.test ftp://nobody:nothing@example.com",
    " ".join(f"{number:016x}" for number in range(20_000)),
)


def reference_scan(text, rules=DEFAULT_RULES):
    matches = [
        (
            match.start(0 if rule.whole_match else rule.group),
            rule_index,
            rule.kind,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


def all_of(*parts):
    return AllOf(frozenset(parts))


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z]+", all_of("aki", "kia")),
        ("ab[cd]", AnyOf(frozenset(["abc", "abd"]))),
        ("abcd?", "abc"),
        (r"abc\d+(xyz|uvw+)", "abc"),
        ("(abc)+.*x{5}", all_of("abc", "xxx")),
        *(
            (pattern, MATCH_ALL)
            for pattern in (
                "[0-9a-f]{16,}",
                "abc|d",
                "(abc)*",
                r"\p{L}abc",
                "[a[b]]cde",
                "(?iu)ask",
            )
        ),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "[ab]", "[^a]", ".", "é", r"\b"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4,}"]),
    ),
    max_leaves=6,
)


@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "b", "Bc", "abc", "é", " "]), max_size=8).map(
        "".join
    ),
)
@settings(max_examples=500, deadline=None, database=None)
def test_trigram_query_has_no_false_negatives(pattern, text):
    assert all(
        holds(build_trigram_query(pattern), match[0])
        for match in re.finditer(pattern, text)
    )


def test_index_candidates_exactly_match_trigram_query(spark):
    texts = {
        doc_id: generate_text(doc_id, 12) for doc_id in [*range(-70, 70), 2**63 - 1]
    }
    docs = documents(spark, list(texts.items()))
    trigram_queries = [
        build_trigram_query(pattern) for pattern in ("kalo.*(mine|tar)", "zzz")
    ]
    index = stored(build_index(docs))
    blocks = search_index(index, trigram_queries).collect()
    for query_index, query in enumerate(trigram_queries):
        candidate_ids = {
            64 * row.block + bit
            for row in blocks
            for bit in range(64)
            if row.candidates[query_index] >> bit & 1
        }
        assert candidate_ids == {
            doc_id for doc_id, text in texts.items() if holds(query, text)
        }
    for rules in (
        [SecretRule("indexed", "kalo[a-z]+")],
        [SecretRule("scanned", r"\w{8}")],
    ):
        assert all(
            row.secrets == reference_scan(row.text, rules)
            for row in find_secrets(docs, rules, index).collect()
        )


def test_secret_spans_match_reference(spark, either_plan):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + TEXTS_WITH_SECRETS),
        (None, ACCESS_KEY),
        (3, ACCESS_KEY),
        (3, ACCESS_KEY),
    ]
    scanned_df = find_secrets(
        documents(spark, rows).withColumnRenamed("lang", "secrets")
    )
    results = scanned_df.collect()
    assert len(results) == len(rows) and all(
        row.secrets == reference_scan(row.text) for row in results
    )
    assert {secret.kind for row in results for secret in row.secrets} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert not re.search("Python|Pandas|InArrow", physical_plan(scanned_df))


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = {
        f"😀 token={'0a' * 10}-x\ufeff, {ACCESS_KEY}": "😀 token=[SECRET]\ufeff, [SECRET]",
        ACCESS_KEY: "[SECRET]",
    }
    texts |= {text: text for text in EDGE_CASE_TEXTS}
    masked_df = mask_secrets(documents(spark, list(enumerate(texts))))
    assert in_order(masked_df.collect()) == in_order(
        documents(spark, list(enumerate(texts.values()))).collect()
    )
    assert mask_secrets(documents(spark, [])).collect() == []


def test_secret_scan_query_matches_reference(spark):
    reference_rules = (
        replace(BASE_RULES[0], whole_match=True),
        SecretRule("access", "AKIA[A-Z0-9]+", min_length=18),
        SecretRule("hex", "[0-9a-f]+", min_length=16),
    )

    def build_expected_row(doc):
        base_spans, all_spans = (
            reference_scan(doc["text"], rules)
            for rules in (reference_rules, (reference_rules[0], *DEFAULT_RULES[1:]))
        )
        base_serialized, all_serialized = (
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
            for spans in (base_spans, all_spans)
        )
        counts = (
            sum(kind == rule.kind for kind, _, _ in base_spans)
            for rule in reference_rules
        )
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(base_serialized.encode()).hexdigest(),
            all_serialized,
        )

    results = queries.secret_scan(spark, get_fixture_folder("sf0.001")).collect()
    assert in_order(results) == in_order(
        map(build_expected_row, load_fixture_rows("documents"))
    ) and any(row.spans for row in results)


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    text = "😀 Token = 0123456789abcdef password=elevenchars"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    (result,) = queries.secret_scan(spark, str(tmp_path)).collect()
    spans = "assign:2:26,hex:10:26"
    assert result == (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
