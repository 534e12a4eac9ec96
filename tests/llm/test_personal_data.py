"""Tests for PII seed detection against Python regexes, and for bootstrapping on known contexts.

All addresses, numbers and identifiers here are synthetic test data.
"""

import random
import re

import pytest

from deedlens.llm import personal_data
from deedlens.llm.personal_data import find_personal_data
from deedlens.scratch import stage
from tests.compare import assert_rows, plan_of
from tests.llm.corpus import make_edge_case_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn = sum(
        sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def seeds(text):
    if not re.search("[0-9@]", text or ""):
        return []
    matches = (
        (kind, match)
        for kind in PII_PATTERNS
        for match in re.finditer(PII_PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_seed_spans_match_reference_regexes(documents):
    rng = random.Random(10)
    parts = [
        *"  ..@@-+_(1)ab😀é\n",
        "a@b.c",
        "10.0.0.",
        "255",
        "256",
        "007",
        "+1 (202) 555-01",
    ]
    parts += ["4111 1111 1111 1111", "4222222222222", "1.2.3.4", "99999999999"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "300.1.2.3.4", "1.2.3.0000000000000004"]
    rows = make_edge_case_rows() + list(enumerate(texts, 100)) + [(None, "x@y.z")] * 2
    result = find_personal_data(documents(rows)).documents.collect()
    actual = [
        (r.doc_id, str([tuple(span[:3]) for span in r.spans if span.is_seed]))
        for r in result
    ]
    assert {kind for text in texts for kind, *_ in seeds(text)} == set(PII_PATTERNS)
    assert_rows(actual, [(doc_id, str(seeds(text))) for doc_id, text in rows])


def test_handles_long_character_runs_and_many_matches(documents):
    texts = ["7" * 200_000, "1 " * 100_000, "a" * 200_000 + "@", "a@b" + ".c" * 50_000]
    rows = list(enumerate([*texts, "é 10.0.0.1," * 20_000]))
    spans_by_doc = dict(find_personal_data(documents(rows)).documents.collect())
    assert [len(spans_by_doc[doc_id]) for doc_id in range(5)] == [0, 0, 0, 1, 20_000]
    assert spans_by_doc[4][-1][:3] == ("ip", 219_991, 219_999)


def make_context_bootstrap_corpus():
    """Build a corpus that needs multiple bootstrapping rounds.

    Seed matches make one context pattern trusted. Its matches make a second pattern trusted,
    which detects one more phone number.
    """
    texts = [
        f"please ring {phone} today"
        for phone in (f"+1 202 555 01{n:02}" for n in range(90))
    ]
    for local_number in (f"555-01{n:02}" for n in range(9)):
        texts += [f"please ring {local_number} today", f"her landline: {local_number}"]
    texts += ["😀 her landline: (020) 7946 0000.", "please ring 2020-01-01 today"]
    texts += [f"part {n}00-7731 was made on 2020-01-01 by us" for n in range(1, 30)]
    return texts + ["copied from +1 202 555 0199"] * 50 + ["copied from 123-4567"]


@pytest.mark.parametrize(("rounds", "more"), [(1, set()), (3, {"(020) 7946 0000"})])
def test_bootstrapping_iteratively_detects_unseen_formats(documents, rounds, more):
    texts = make_context_bootstrap_corpus()
    findings = find_personal_data(documents(list(enumerate(texts))), rounds=rounds)
    bootstrapped_matches = [
        (span.kind, texts[doc_id][span.start : span.end])
        for doc_id, spans in findings.documents.collect()
        for span in spans
        if not span.is_seed
    ]
    expected = [f"555-01{n:02}" for n in range(9)] * 2 + [*more]
    assert_rows(bootstrapped_matches, [("phone", value) for value in expected])
    trusted = {row.pattern: row.confidence for row in findings.patterns.collect()}
    expected_confidence = 0
    for _ in range(rounds):
        expected_confidence = (90 + 9 * expected_confidence) / 101
    assert trusted["please ring _"] == pytest.approx(expected_confidence)
    assert ("her landline _" in trusted) == bool(
        more
    ) and "copied from _" not in trusted


def test_known_identifiers_seed_custom_pii_kind(documents, table):
    rows = [(n, f"customer number KD-{n:04}") for n in range(8)]
    identifiers = [(f"KD-{n:04}", "customer") for n in range(7)] + [
        (None, "x"),
        ("KD-0007", None),
    ]
    identifiers_df = table("identifier string, kind string", identifiers)
    spans_by_doc = dict(
        find_personal_data(documents(rows), identifiers_df).documents.collect()
    )
    assert [span[:4] for span in spans_by_doc[7]] == [("customer", 16, 23, False)]


def test_empty_input_has_no_findings_and_plans_have_no_python_udfs(
    documents, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        personal_data, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    actual_df = find_personal_data(documents([])).documents
    assert actual_df.collect() == []
    assert not re.search(
        "Python|Pandas|Arrow", "".join(map(plan_of, [*staged_dfs, actual_df]))
    )
