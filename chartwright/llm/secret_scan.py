"""Detect and redact credentials in three increasingly expensive steps, without a shuffle.

A single Aho-Corasick pass finds the keywords of all secret kinds. Each kind's regex then runs only at positions where
one of its keywords starts. Finally, matches of formats with an embedded checksum are validated against it.

The automaton scans a normalised copy of the text, with letters lowercased and every hex digit mapped to ``0``.
This lets the same pass find bare digit sequences, which have no keyword of their own.
"""

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from chartwright.llm import checksums
from chartwright.llm.batches import python_values, with_arrow_columns
from chartwright.llm.documents import sanitise_text

SECRETS_FIELD = (
    "secrets array<struct<kind: string, start: long, end: long, value_start: long>>"
)
EDITS_FIELD = "edits array<struct<start: long, end: long, replacement: string>>"

_FOLDING_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)

Span = tuple[str, int, int, int]


@dataclass(frozen=True)
class SecretKind:
    """A credential format. Every match starts with one of the ``keywords``, none of which may contain another.

    Capture group ``group`` holds the secret value and must end the match. A match is discarded if its value is
    shorter than ``shortest`` or fails ``checksum``.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: str
    group: int = 0
    shortest: int = 1
    checksum: Callable[[str], bool] | None = None


PLAIN_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretKind("access", ("AKIA",), r"AKIA[A-Z0-9]+", shortest=20),
    SecretKind("hex", ("0" * 24,), r"[0-9a-f]+", shortest=24),
)
CHECKED_KINDS = (
    SecretKind(
        "crc_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_[0-9A-Za-z]{36}",
        checksum=checksums.has_crc32_suffix,
    ),
    SecretKind(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        checksum=checksums.is_base58_check,
    ),
    SecretKind(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        checksum=checksums.is_bech32,
    ),
    SecretKind(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"(?<!\w)(?<!\d\.)(?:3[47]\d{13}|(?:4\d|5[1-5]|6[025])\d\d([ -]?)\d{4}\1\d{4}\1\d{4})(?!\w)",
        checksum=checksums.passes_luhn,
    ),
)
KINDS = PLAIN_KINDS + CHECKED_KINDS


def find_secrets(docs: DataFrame, kinds: Sequence[SecretKind] = KINDS) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end, value_start)`` with code point offsets and an exclusive end.

    A span covers the full match, so an assignment's span starts at its keyword and the secret value at ``value_start``.
    Matches of one kind are leftmost and non-overlapping, but different kinds may overlap. Spans are sorted by start,
    with ties broken by the order of ``kinds``. Null or empty text yields an empty array.

    Texts are never truncated. All rows are preserved, including duplicates, and empty input returns no rows. Other
    columns pass through unless their names collide with the new column.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [list(map(Scanner(kinds).scan, python_values(texts)))]

    return with_arrow_columns(docs, [sanitise_text()], SECRETS_FIELD, scan_batch)


def redact_secrets(
    docs: DataFrame, kinds: Sequence[SecretKind] = KINDS, marker: str = "[REDACTED]"
) -> DataFrame:
    """Add ``secrets`` as in :func:`find_secrets`, plus the ``redacted`` text and the ``edits`` applied.

    Each secret value is replaced with ``marker``, and overlapping or adjacent values share one marker. Text without
    secrets is unchanged, and null text becomes an empty string.
    """

    def redact_batch(texts: pa.Array) -> list:
        texts = python_values(texts)
        secrets = list(map(Scanner(kinds).scan, texts))
        merged_ranges = list(map(_merge_spans, secrets))
        redacted = [
            marker.join(_split_around_ranges(text, ranges))
            for text, ranges in zip(texts, merged_ranges)
        ]
        return [
            secrets,
            redacted,
            [
                [(start, end, marker) for start, end in ranges]
                for ranges in merged_ranges
            ],
        ]

    return with_arrow_columns(
        docs,
        [sanitise_text()],
        f"{SECRETS_FIELD}, redacted string, {EDITS_FIELD}",
        redact_batch,
    )


class Scanner:
    def __init__(self, kinds: Sequence[SecretKind]):
        self._kinds = kinds
        self._patterns = [re.compile(kind.pattern, re.ASCII) for kind in kinds]
        self._keywords = ahocorasick.Automaton()
        for kind_idx, kind in enumerate(kinds):
            for keyword in set(map(_fold_to_ascii, kind.keywords)):
                self._keywords.add_word(
                    keyword,
                    [*self._keywords.get(keyword, []), (kind_idx, len(keyword))],
                )
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[Span]:
        spans, last_match_end = [], [0] * len(self._kinds)
        for end_idx, hits in self._keywords.iter(_fold_to_ascii(text)):
            for kind_idx, length in hits:
                position = end_idx + 1 - length
                if position < last_match_end[kind_idx] or not (
                    match := self._patterns[kind_idx].match(text, position)
                ):
                    continue
                last_match_end[kind_idx], kind = match.end(), self._kinds[kind_idx]
                value = match[kind.group]
                if len(value) >= kind.shortest and (
                    kind.checksum is None or kind.checksum(value)
                ):
                    spans.append(
                        (match.start(), kind_idx, match.end(), match.start(kind.group))
                    )
        return [
            (self._kinds[kind_idx].name, start, *rest)
            for start, kind_idx, *rest in sorted(spans)
        ]


def _fold_to_ascii(text: str) -> str:
    """Normalise text for keyword matching, emitting one ASCII character per code point to preserve offsets."""
    return text.encode("ascii", "replace").translate(_FOLDING_TABLE).decode("ascii")


def _merge_spans(secrets: list[Span]) -> list[list[int]]:
    ranges = []
    for start, end in sorted((value_start, end) for _, _, end, value_start in secrets):
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    return ranges


def _split_around_ranges(text: str, ranges: list[list[int]]) -> list[str]:
    boundaries = [0, *(offset for span in ranges for offset in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
