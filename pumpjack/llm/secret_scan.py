"""Detect secrets in text using regex patterns and a token efficiency heuristic.

A BPE tokenizer encodes words and identifiers with a few long tokens, but needs a token for every one or two
characters of a random string. Digests, UUIDs and some abbreviated identifiers also tokenize poorly, so they
are filtered out first to avoid false positives.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from pumpjack.llm.frames import map_texts, sanitize_text
from pumpjack.llm.vocabularies import read_vocabulary

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANDOM = "random"


class SecretPattern(NamedTuple):
    """A detection rule: leftmost, non-overlapping matches of `pattern` whose `group` has at least `min_length` characters."""

    pattern: str
    group: int
    min_length: int
    # Prefilter regex that must match every text containing this secret. Arrow runs it much faster than a Python scan.
    sign: str


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        sign="(?i)passw|secret|token|api_?key",
    ),
    "access": SecretPattern("AKIA[A-Z0-9]+", group=0, min_length=20, sign="AKIA"),
    "hex": SecretPattern("[0-9a-f]{24,}", group=0, min_length=24, sign="[0-9a-f]{24}"),
}
SECRET_KINDS = [*SECRET_PATTERNS, RANDOM]

# Hexadecimal MD5, SHA-1 and SHA-2 digests, UUIDs, and integrity hashes prefixed with their algorithm.
DIGEST_PATTERN = re.compile(
    r"(0x)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(md5|sha\d+)-.+",
    re.IGNORECASE,
)
DIGEST_LABEL_PATTERN = re.compile(
    r"""(md5|sha-?\d+|h1|checksum|digest|etag)["']?[ :=]+["']?\Z""", re.IGNORECASE
)
LABEL_LOOKBEHIND_CHARS = 16
# One delimited part of an identifier or path: lowercase, uppercase or camel case words, then an optional number.
NAME_PART_PATTERN = re.compile(
    r"([a-z]*+([A-Z]{1,5}[a-z]{2,}+|Id|To|By|Of|In|On|At|Is)*+|[A-Z][a-z]|[A-Z]++)\d*+"
)
# A same-case run this long is not an abbreviation and rarely a word, so it goes through the token efficiency check.
SAME_CASE_RUN_PATTERN = re.compile("[a-z]{16}|[A-Z]{16}")


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    min_length: int = 16,
    max_chars_per_token: float = 1.9,
) -> DataFrame:
    """Return doc_id and `secrets`, an array of (kind, start, end), for each document without a shuffle.

    Offsets are in code points and the end is exclusive. Spans are sorted by start, then in SECRET_KINDS order,
    and spans of different kinds may overlap. SECRET_PATTERNS matches are always reported in full, so an `assign`
    span extends from the keyword to the end of the value. A `random` span is a run of at least `min_length` base64
    characters that is not a digest or identifier, is not contained in another span, and has at most
    `max_chars_per_token` characters per token. Same-case runs under 16 letters are treated as words or identifiers.

    Null or empty texts have no secrets, and long texts are not truncated. Null IDs and duplicate rows are
    preserved, and other columns are ignored. Empty input returns no rows.
    """
    vocabulary = read_vocabulary(vocabulary_path, DEFAULT_VOCABULARY)
    base64_regex = f"[A-Za-z0-9+/_-]{{{min_length},}}"
    candidate = SecretPattern(
        base64_regex + "={0,2}", group=0, min_length=min_length, sign=base64_regex
    )
    return map_texts(
        docs.select("doc_id", sanitize_text()),
        lambda: partial(
            _scan, _build_tokenizer(vocabulary), candidate, max_chars_per_token
        ),
        "secrets array<struct<kind string, start long, end long>>",
    )


def _build_tokenizer(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    return tiktoken.Encoding(
        "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _find_matches(
    rule: SecretPattern, texts: pa.Array
) -> Iterator[tuple[int, re.Match]]:
    pattern = re.compile(rule.pattern, re.ASCII)
    for row in np.flatnonzero(pc.match_substring_regex(texts, rule.sign)).tolist():
        for match in pattern.finditer(texts[row].as_py()):
            if len(match[rule.group]) >= rule.min_length:
                yield row, match


def _is_false_positive(match: re.Match) -> bool:
    """Return whether the match is a digest, or an identifier or path made of words, numbers and digests."""
    if DIGEST_PATTERN.fullmatch(match[0]) or DIGEST_LABEL_PATTERN.search(
        match.string, match.start() - LABEL_LOOKBEHIND_CHARS, match.start()
    ):
        return True
    return all(
        DIGEST_PATTERN.fullmatch(segment) or _is_identifier(segment)
        for segment in match[0].rstrip("=").split("/")
    )


def _is_identifier(segment: str) -> bool:
    return not SAME_CASE_RUN_PATTERN.search(segment) and all(
        map(NAME_PART_PATTERN.fullmatch, re.split("[+_-]", segment))
    )


def _scan(
    tokenizer: tiktoken.Encoding,
    candidate: SecretPattern,
    max_chars_per_token: float,
    texts: pa.Array,
) -> list:
    spans_by_row: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for kind, rule in SECRET_PATTERNS.items():
        for row, match in _find_matches(rule, texts):
            spans_by_row[row].append((kind, *match.span()))
    for row, match in _find_matches(candidate, texts):
        if not _is_false_positive(match) and len(
            match[0]
        ) <= max_chars_per_token * _count_tokens(tokenizer, match[0]):
            spans_by_row[row].append((RANDOM, *match.span()))
    return [[list(_sort_and_deduplicate_spans(spans)) for spans in spans_by_row]]


def _count_tokens(
    tokenizer: tiktoken.Encoding, text: str, chunk_size: int = 4096
) -> int:
    """Count tokens in chunks, because BPE merging can take quadratic time on a very long string."""
    return sum(
        len(tokenizer.encode_ordinary(text[start : start + chunk_size]))
        for start in range(0, len(text), chunk_size)
    )


def _sort_and_deduplicate_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
    ):
        if kind != RANDOM or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
