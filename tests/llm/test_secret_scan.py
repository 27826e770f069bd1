"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from chartwright.llm import checksums, queries, secret_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    write_corpus,
    random_text,
    read_texts,
    with_conflicting_columns,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "passwd",
    "secre",
    "t",
    "api",
    "_",
    "key",
    "AKIA",
    "akia",
    "=",
    ":",
    " ",
    '"',
    "'",
    "\n",
]
TEXT_FRAGMENTS += [
    "0123456789ab",
    "ABCDEF012345",
    "Z9Z9Z9Z9",
    "abc",
    "é",
    "🌙",
    "toKen",
    "ſecret",
    "İ",
]


def reference_scan(text):
    matches = [
        (match.start(), rule_index, kind, match.end(), match.start(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, *rest) for start, _, kind, *rest in sorted(matches)]


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def crc_token():
    body = "MadeUpForTheTest" + "z" * 14
    return f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)}"


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum), checksums.BASE58, 111)


def age_key():
    """Return the age secret key whose 32 bytes are all 0x42."""
    return "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_prefiltered_scan_matches_full_scan(text):
    assert secret_scan.Scanner(secret_scan.PLAIN_KINDS).scan(text) == reference_scan(
        text
    )


def test_checksummed_formats_require_valid_checksum():
    scan = secret_scan.Scanner(secret_scan.CHECKED_KINDS).scan
    secrets = [
        ("crc_token", crc_token()),
        ("wallet_key", wallet_key()),
        ("age_key", age_key()),
    ]
    for kind, secret in [
        *secrets,
        ("card", "4" + "1" * 15),
        ("card", "4111 1111 1111 1111"),
    ]:
        assert scan(f"é🌙 {secret}.") == [(kind, 3, 3 + len(secret), 3)]
        assert scan(f"é🌙 {secret[:-9]}7{secret[-8:]}.") == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    filler = random_text(1, 1000) * 800
    texts = [
        f'token = "{"0f" * 20}" and {crc_token()}',
        f"{filler} AKIA{'Z' * 16}",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        secret_scan.redact_secrets(
            with_conflicting_columns(make_documents(spark, texts), "secrets", "Edits"),
            marker="#",
        )
    )
    assert rows[0].secrets == [
        ("assign", 0, 49, 9),
        ("hex", 9, 49, 9),
        ("crc_token", 55, 95, 55),
    ]
    assert rows[0].edits == [(9, 49, "#"), (55, 95, "#")]
    assert [row.redacted for row in rows] == [
        'token = "#" and #',
        f"{filler} #",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]


def test_scan_secrets_matches_reference_on_sample_and_edge_case_documents(
    spark, data_dir, tmp_path
):
    rng = random.Random(0)
    texts = [
        *read_texts(spark, data_dir),
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=900)) for _ in range(50)),
    ]
    rows = collect_sorted_by_id(
        queries.scan_secrets(spark, write_corpus(spark, tmp_path, texts))
    )
    for row, text in zip(rows, texts, strict=True):
        expected = reference_scan(text)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end, _ in expected]
        assert row[1:4] == tuple(
            sum(kind == name for kind, *_ in expected) for name, *_ in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert all(sum(row[column] for row in rows) for column in (1, 2, 3))
    assert any("card:" in row.spans for row in rows)
