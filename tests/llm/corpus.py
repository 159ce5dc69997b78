"""Synthetic documents and a brute-force connected components reference, shared across tests."""

import os
import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from comarca.llm.documents import resolve_tokenizer_path
from comarca.sources.tables import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "count",
    "size",
    "key",
    "node",
    "root",
    "kept",
    "score",
    "lines",
    "removed",
    "words",
    "ids",
    "start",
    "length",
    "shard",
    "slot",
    "value",
    "name",
    "origin",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "\0 nul\0",
    "Ñandú İstanbul ΟΔΟΣ é  no break\u0085",
    "漢字かな 🎭👩‍👩‍👧 한글",
    "it's they're I'LL 'd !'s 12ab3",
    "a <|endoftext|>  <|endoftext|>b <|endoftext",
]


def prose(rng: random.Random, words: int) -> str:
    """Generate text with the given number of random, mostly distinct words."""
    syllables = [consonant + vowel for consonant in "bdfglmnrst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text: a navigation menu, all-caps exclamations or repeated words."""
    menu = prose(rng, words).replace(" ", " | ")
    exclamations = prose(rng, words).replace(" ", "!! ")
    repeated_words = "".join(
        f"{word} " * 30 for word in prose(rng, words // 30 + 1).split()
    )
    return rng.choice([menu, exclamations.upper(), repeated_words])


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word replacements, insertions or deletions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[prose(rng, 1)], [prose(rng, 1), words[index]], []]
        )
    return " ".join(words)


def with_edge_case_ids(texts: Iterable[str | None], seed: int = 0) -> list[tuple]:
    """Return ``(doc_id, text)`` rows sorted by id, including boundary, duplicate and null ids."""
    texts = list(texts)
    random.Random(seed).shuffle(texts)
    rows = list(zip([-(2**63), *range(len(texts) - 3), 2**63 - 1, None], texts))
    return sorted(rows + rows[3:6], key=lambda row: (row[0] is None, row[0]))


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ids and texts, with extra columns to test for name collisions."""
    df = create_literal_df(spark, list(rows), "doc_id bigint, text string").repartition(
        num_partitions
    )
    return df.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def vocabulary_path(name: str) -> str:
    """Return the path of a public vocabulary file, or skip the test if TOKENIZER_DIR is unset."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary files")
    return resolve_tokenizer_path(name)


def brute_force_components(items: Sequence, has_edge: Callable) -> list[int]:
    """Label each item with the smallest index in its connected component, comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels
