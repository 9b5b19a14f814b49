"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanloom.plans.sizing import local_frame

_SYLLABLES = ("ka", "lo", "mi", "ra", "tu", "sen", "vé", "Dor")

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id key n row doc group score digest fingerprint copy place draw rate count start length"
    " offset ids shard cell point vector payload kept depth kind json origin"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def get_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = split_words(text)
    starts = range(max(1, len(words) - width + 1))
    return {tuple(words[start : start + width]) for start in starts if words}


# Null, empty and blank texts, unusual whitespace, a very long word and text, null and duplicate ids.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "  oNE\n"),
    (6, "Ünï\xa0cödé  　 \x1c 漢字 🙂 it's \x00 <|endoftext|>  "),
    (7, "x" * 20_000),
    (8, generate_text(8, 330_000)),
    (None, generate_text(9, 30)),
    (10, generate_text(10, 40)),
    (10, generate_text(10, 40)),
    (-11, generate_text(11, 50)),
]


def make_documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with operator column names."""
    return with_conflicting_columns(
        local_frame(spark, rows, "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each vertex to the smallest id in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b not in components.setdefault(a, {a}):
            merged = components[a] | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return {vertex: min(component) for vertex, component in components.items()}
