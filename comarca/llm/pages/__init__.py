"""Extract the main text of web pages by classifying their blocks with a recurrent network.

A page is represented as a sequence of leaf blocks. A bidirectional LSTM reads each block's tag path
and hashed words, so every block is classified in the context of the whole page: a paragraph is main
text after a headline, but not after a commenter's name (Leonhardt, Anand and Khosla, "Boilerplate
Removal using a Neural Sequence Labeling Model", 2020). Extraction is a single scan with no shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from comarca.llm.batches import iter_sub_batches
from comarca.llm.documents import text_or_empty
from comarca.llm.pages import lstm
from comarca.llm.pages.blocks import leaf_blocks
from comarca.llm.pages.examples import generate_synthetic_example, label_from_markup
from comarca.llm.pages.features import iter_block_features

# Minimum size of the word pool from which synthetic layouts draw their text.
_MIN_WORDS = 2000


def train_block_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    num_layouts: int = 2500,
    num_updates: int = 700,
) -> lstm.Labeller:
    """Train the block labeller on a DataFrame with an ``html`` column. No labels are required.

    The training set is at most ``max_pages`` full pages, sampled by content hash and weakly
    labelled from their markup, plus ``num_layouts`` synthetic layouts filled with their words.
    Duplicate pages count once. With empty input, only the synthetic layouts are used.
    """
    hashed = pages.select(text_or_empty("html").alias("html")).withColumn(
        "lot", xxhash64("html")
    )
    sampled_hashes = hashed.select("lot").distinct().orderBy("lot").limit(max_pages)
    sample = hashed.join(broadcast(sampled_hashes), "lot").distinct().collect()
    return fit_labeller([row.html for row in sorted(sample)], num_layouts, num_updates)


def fit_labeller(
    sample: Sequence[str], num_layouts: int, num_updates: int
) -> lstm.Labeller:
    """Train the block labeller on in-memory HTML pages."""
    examples = [
        label_from_markup(blocks) for blocks in map(leaf_blocks, sample) if blocks
    ]
    words = [
        word
        for page in examples
        for block in page.blocks
        for word in block.text.split()
    ]
    words += [f"w{i}" for i in range(_MIN_WORDS - len(words))]
    examples += [generate_synthetic_example(words, seed) for seed in range(num_layouts)]
    blocks, labels = zip(*examples)
    features = np.concatenate(list(iter_block_features(blocks)))
    return lstm.train(
        features, np.concatenate(labels), list(map(len, blocks)), num_updates
    )


def main_text(labeller: lstm.Labeller, column: str = "html") -> Column:
    """Return a column of each page's main-content blocks, in order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles,
    comments and hidden elements are always excluded. Malformed markup and pages of any length or
    depth are parsed in full. A null or empty page, or one with no main text, gives an empty string.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sub_batch in iter_sub_batches(batches):
            yield pa.array(
                predict_main_texts(labeller, sub_batch.to_pylist()), pa.string()
            )

    return extract(text_or_empty(column))


def extract_main_text(pages: DataFrame, labeller: lstm.Labeller) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column holding each page's :func:`main_text`.

    Rows are processed independently, so duplicates get identical text, and empty input gives an
    empty result. An existing ``text`` column is overwritten; other columns, including their nulls,
    pass through unchanged.
    """
    return pages.withColumn("text", main_text(labeller)).drop("html")


def predict_main_texts(labeller: lstm.Labeller, pages: Sequence[str]) -> list[str]:
    """Return the main text of in-memory pages, keeping blocks with a probability of at least 0.5."""
    blocks = [leaf_blocks(html) for html in pages]
    lengths = np.array([len(page) for page in blocks])
    is_main = (
        lstm.predict_probabilities(labeller, iter_block_features(blocks), lengths)
        >= 0.5
    )
    return [
        "\n\n".join(block.text for block in compress(page, mask))
        for page, mask in zip(blocks, np.split(is_main, lengths.cumsum()))
    ]
