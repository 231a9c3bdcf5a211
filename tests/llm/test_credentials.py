"""Tests for secret scanning and proximity matching of credential components. All credentials are fake."""

import random
import re
from collections import Counter

import pytest

from boltgrid.llm.credentials import find_credentials
from tests.llm.corpus import texts

ACCESS = "AKIA" + "MADEUP234567MADE"
HEX = "0123456789abcdef" * 2
FAKE_SECRET = "madeUp7key/ForTests" * 2 + "xY"


def reference_strong_spans(text, whole_matches=False):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = (
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


def collect_detected_credentials(spark, cases, **options):
    rows = find_credentials(texts(spark, enumerate(cases)), **options).collect()
    return {
        cases[n]: [(span.kind, cases[n][span.start : span.end]) for span in spans]
        for n, spans in rows
    }


def test_reports_weak_matches_only_near_complementary_match(spark):
    cases = {
        f"😀 {ACCESS} {FAKE_SECRET}": [("access", ACCESS), ("opaque", FAKE_SECRET)],
        f"{ACCESS}\n \n{FAKE_SECRET}": [("access", ACCESS)],
        f"{FAKE_SECRET} pwd=abc": [],
        "user=ann host=db.test see https://docs.test/": [],
        "DB_USER=ann\nPassword: 'abc'": [("account", "ann"), ("short_secret", "abc")],
        "pg://ann:pw@db.test:5432/x": [
            ("url_account", "ann"),
            ("url_password", "pw"),
            ("url_host", "db.test:5432"),
        ],
        f'token = "{HEX}" server=a.test': [
            ("assign", HEX),
            ("hex", HEX),
            ("server", "a.test"),
        ],
        f"user=ann {'plainletters' * 4}": [],
        "": [],
        None: [],
    }
    assert collect_detected_credentials(spark, list(cases)) == cases


@pytest.mark.parametrize("length", [257, 1000, 200_000])
def test_detects_url_credentials_of_any_length(spark, length):
    # A fake token that matches neither the opaque nor the hex pattern.
    token = ("made-up%" * length)[:length]
    cases = {
        f"https://{user}:{password}@db.test/": [
            ("url_account", user),
            ("url_password", password),
            ("url_host", "db.test"),
        ]
        for user, password in [("aws", token), (token, "pw"), (token, token)]
    }
    cases[f"https://{token}@db.test/ pwd=abc"] = [
        ("url_host", "db.test"),
        ("passcode", "abc"),
    ]
    cases[f"https://{token}:{token}/"] = []
    assert collect_detected_credentials(spark, list(cases)) == cases


@pytest.mark.parametrize("max_gap", [9, 200])
def test_max_gap_is_exact_at_any_offset(spark, max_gap):
    cases = {
        f"{' ' * offset}{first}=a{' ' * (gap - 5)}{second}=b": gap <= max_gap
        for first, second in [("user", "pass"), ("pass", "user")]
        for offset in range(0, 210, 7)
        for gap in (max_gap, max_gap + 1)
    }
    detected = collect_detected_credentials(spark, list(cases), max_gap=max_gap)
    assert {text: len(spans) for text, spans in detected.items()} == {
        text: 2 * within_gap for text, within_gap in cases.items()
    }


def test_strong_spans_match_reference_regex_scan(spark):
    rng = random.Random(6)
    fragments = [
        "Token",
        "to\N{KELVIN SIGN}en",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "ABCD1234",
        HEX[:16],
        "\n\n",
        "x",
    ]
    rows = [
        (n % 250 or None, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for n in range(500)
    ]
    rows += [
        (1, "filler " * 200_000 + f"secret={HEX}"),
        (2, "user=a pin=1 token=12345678 " * 3000),
        rows[3],
    ]
    detected = find_credentials(texts(spark, rows)).collect()
    strong_spans = Counter(
        (n, *((s.kind, s.start, s.end) for s in spans if s.strong))
        for n, spans in detected
    )
    assert strong_spans == Counter(
        (n, *reference_strong_spans(text)) for n, text in rows
    )
    assert max(len(spans) for _, spans in detected) == 9000


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(texts(spark, [])).collect() == []
