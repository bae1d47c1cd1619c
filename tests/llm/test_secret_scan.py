"""Tests for secret scanning. All credentials in this file are fake."""

import base64
import hashlib
import random
import re
import string
from itertools import pairwise

import pytest

from pumpjack.llm.queries import secret_spans
from pumpjack.llm.secret_scan import DEFAULT_VOCABULARY, find_secrets
from pumpjack.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
)
from tests.support import frame, to_sorted_tuples

RANDOM_KEY = "q8Zr3LxV0bT7nYw2KfJ9uHd4"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_secret_spans(spark, texts):
    rows = zip(
        texts, collect_sorted_by_id(find_secrets(documents(spark, texts))), strict=True
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in row["secrets"]]
        for text, row in rows
    ]


def test_spans_use_code_point_offsets_and_long_texts_are_fully_scanned(spark):
    digest = "0123456789abcdef" * 2
    access = "AKIA" + "Q7" * 8
    texts = [
        f"🙂é Token = '{digest}' {access}",
        f"{generate_random_text(random.Random(0), 200_000)} é {RANDOM_KEY}.",
        "secret: short",
    ]
    assert find_secret_spans(
        spark, [*texts, f"passwd={RANDOM_KEY}", *EDGE_CASE_TEXTS]
    ) == [
        [("assign", f"Token = '{digest}"), ("hex", digest), ("access", access)],
        [("random", RANDOM_KEY)],
        [],
        [("assign", f"passwd={RANDOM_KEY}")],
        *[[]] * len(EDGE_CASE_TEXTS),
    ]


def test_assignment_span_includes_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    documents(spark, ["🙂 my_api_key: 'abcdef' password = abcde"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    [row] = collect_sorted_by_id(secret_spans(spark, str(tmp_path)))
    assert (row["n_assign"], row["spans"]) == (1, "assign:5:21")
    assert row["base_sha256"] == hashlib.sha256(b"assign:5:21").hexdigest()


def test_detects_random_strings(spark):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "_-")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in [20, 32, 40, 64] * 25
    ]
    detected_spans = find_secret_spans(spark, [f"use {key} here" for key in keys])
    assert sum(
        spans == [("random", key)] for key, spans in zip(keys, detected_spans)
    ) >= 0.98 * len(keys)


@pytest.mark.parametrize("digits", ["", string.digits])
@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters]
)
def test_detects_random_strings_for_each_alphabet(spark, letters, digits):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(letters + digits, k=size)) for size in [20, 32, 40, 64] * 50
    ]
    detected_spans = find_secret_spans(spark, [f"use {key} here" for key in keys])
    assert sum(
        spans == [("random", key)] for key, spans in zip(keys, detected_spans)
    ) >= 0.9 * len(keys)


def test_chars_per_token_check_matches_reference_bpe(spark):
    lines = map(bytes.split, read_vocabulary(None, DEFAULT_VOCABULARY).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def count_tokens(parts):
        merges = [
            (ranks[pair], pos)
            for pos, pair in enumerate(map(b"".join, pairwise(parts)))
            if pair in ranks
        ]
        pos = min(merges)[1] if merges else None
        return (
            len(parts)
            if pos is None
            else count_tokens(
                [*parts[:pos], parts[pos] + parts[pos + 1], *parts[pos + 2 :]]
            )
        )

    rng = random.Random(4)
    candidates = [
        "".join(rng.choices([*"ghjkqvwxyz", "tion", "ing"], k=16)) for _ in range(300)
    ]
    expected = [
        len(candidate) <= 1.9 * count_tokens([letter.encode() for letter in candidate])
        for candidate in candidates
    ]
    assert [
        bool(spans) for spans in find_secret_spans(spark, candidates)
    ] == expected and 50 < sum(expected) < 250


def test_digests_identifiers_and_words_are_not_flagged_as_random(spark):
    digest = hashlib.sha256(b"made up").hexdigest()
    non_secrets = [
        digest,
        digest.upper(),
        f"org/repo/commit/{digest[:40]}",
        "3f2504e0-4f89-41d3-9a0c-0305e82c3301",
        f"sha384-{RANDOM_KEY}",
        f"h1:{RANDOM_KEY}=",
        "getElementsByTagName",
        "XMLHttpRequestUpload2",
        "MAX_TCP_RCV_WND_SZ",
        "x86_64-pc-linux-gnu",
        "Donaudampfschifffahrt",
        "12345678901234567890",
        "-" * 40,
    ]
    assert [
        span
        for spans in find_secret_spans(spark, non_secrets)
        for span in spans
        if span[0] == "random"
    ] == []


def test_pattern_rules_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    parts = [
        "token",
        "API_KEY",
        "toKen",
        "ſecret",
        "=",
        " : ",
        "'",
        "AKIA",
        "ABCD2345",
        "0123abcdef45",
        "é",
        " ",
        "x",
    ]
    texts = [None, *("".join(rng.choices(parts, k=60)) for _ in range(400))]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, row in zip(
        texts, collect_sorted_by_id(secret_spans(spark, str(tmp_path))), strict=True
    ):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        formatted_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))


def test_handles_null_ids_duplicates_and_empty_input(spark):
    docs = frame(
        spark, "doc_id long, text string", (None, RANDOM_KEY), (1, ""), (1, "")
    )
    assert to_sorted_tuples(find_secrets(docs)) == [
        (1, []),
        (1, []),
        (None, [("random", 0, 24)]),
    ]
    assert find_secret_spans(spark, []) == []
