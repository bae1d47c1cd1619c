"""Small synthetic corpora, helpers and reference implementations for the LLM tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "\x00",
    "Ünï çödé 漢字 🙂 x y ▁",
    "same text",
    "same text",
]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "count",
    "digest",
    "node",
    "block",
    "rank",
    "size",
    "kept",
    "score",
    "Runs",
    "at",
    "a.b",
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and extra columns with conflicting names."""
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", *enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER if lower else {})
    )


def ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def one_edit_apart(first: str, second: str) -> bool:
    if len(first) == len(second):
        return sum(a != b for a, b in zip(first, second)) == 1
    shorter, longer = sorted([first, second], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_variants(counts: dict[str, int], min_ratio: int) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) for each word by comparing all pairs."""
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def group_conversations(rows: Iterable[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into an ordered list of (role, text) turns per conversation."""
    conversations: dict[int, list[tuple[str, str]]] = {}
    sorted_turns = sorted(
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, *_, role, text in sorted_turns:
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build an in-memory trie of conversation turns and return one tuple per node.

    Each tuple is (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved bytes, IDs ending at the node).
    """
    nodes: list[dict] = []

    def add_node(parent: dict | None, size_bytes: int) -> dict:
        depth = parent["depth"] + 1 if parent else 0
        nodes.append(
            dict(
                parent=parent,
                size=size_bytes,
                depth=depth,
                members=[],
                ends=[],
                children={},
            )
        )
        return nodes[-1]

    for conv_id, turns in sorted(conversations.items()):
        node = nodes[0] if nodes else add_node(None, 0)
        node["members"].append(conv_id)
        for turn in turns:
            if turn not in node["children"]:
                node["children"][turn] = add_node(node, len(turn[1].encode()))
            node = node["children"][turn]
            node["members"].append(conv_id)
        node["ends"].append(conv_id)
    rows = []
    for node in reversed(nodes):
        conv_ids, children = node["members"], node["children"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (
            sum(child["saved"] for child in children)
            + (len(conv_ids) - 1) * node["size"]
        )
        stats = (
            len(conv_ids),
            len(children),
            node["leaves"],
            node["saved"],
            node["ends"],
        )
        rows.append(
            (
                conv_ids[0],
                node["depth"],
                node["parent"] and node["parent"]["members"][0],
                *stats,
            )
        )
    return sorted(rows)
