"""Synthetic test documents and reference implementations of shingling and similarity."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "the ing er an sh ou wh ble tion nd".split(),
    "bb": "ción ez ll ado que os ñ mente ci ra".split(),
    "cc": "sch ung keit ein ge ber lich tz ö pf".split(),
}


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Return ``text`` with ``mark`` appended to the words at the given positions."""
    return " ".join(
        word + mark * (i in positions) for i, word in enumerate(text.split())
    )


def documents(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the columns in ``extra_schema``."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def add_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``extra_cols`` and columns that collide with internal names, all set to "mine"."""
    default_cols = [
        "document",
        "row",
        "count",
        "digest",
        "position",
        "node",
        "_salt",
        "a.b",
    ]
    return df.withColumns(dict.fromkeys([*default_cols, *extra_cols], lit("mine")))


def shingle_list(text: str | None, shingle_size: int = 5) -> list[tuple[str, ...]]:
    """Return the word shingles of ``text`` in order."""
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return [
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]


def weighted_jaccard(left: Counter, right: Counter) -> float:
    """Return the sum of element-wise minimum weights divided by the sum of maximum weights."""
    return (left & right).total() / max((left | right).total(), 1)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the largest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: max(members) for node, members in components.items()}
