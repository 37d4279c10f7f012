"""Synthetic test corpora and pure-Python reference implementations of steps shared by several operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = [
    "row",
    "doc",
    "digest",
    "count",
    "draw",
    "number",
    "node",
    "first",
    "tokens",
    "_salt",
    "a.b",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with internal ones, each holding its own name as a literal."""
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in [*INTERNAL_COLUMN_NAMES, *extra_names]],
    )


def assert_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        smaller_root, larger_root = sorted(map(find_root, edge))
        parents[larger_root] = smaller_root
    return {node: find_root(node) for node in parents}


def remove_spans(text: str | None, spans: Sequence) -> str | None:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text
