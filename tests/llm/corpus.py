"""Helpers for building small synthetic corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_folder, make_df
from wishlake.datasets import table_path

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ["ta", "ko", "mi", "ra", "su", "ne", "lo", "pa", "ki", "do"],
    "bb": ["schw", "ür", "eng", "pf", "äh", "tz", "ung", "eib", "ßo", "ach"],
}


def words(rng: Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(rng: Random, word_count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, word_count, lang))


def replace_random_words(rng: Random, text: str, count: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), count):
        tokens[position] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of the texts with sequential ids starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def read_fixture_rows(table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    return pq.read_table(table_path(data_folder(scale_factor), table_name)).to_pylist()


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(1, len(tokens) - width + 1))
        }
        if tokens
        else set()
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
