"""Extract the main text of web pages using shallow features (after Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is split into text blocks. A decision tree classifies each block as content or boilerplate from the word
count and link density of the block and its two neighbours, and from features of the surrounding markup (see
`html_blocks`). Extraction runs within each partition, without a shuffle.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from barflow.functions.columns import ColumnOrName
from barflow.llm.decision_tree import Tree, grow_tree
from barflow.llm.html_blocks import FEATURES, text_blocks
from barflow.llm.page_layouts import labelled_pages
from barflow.llm.sampling import sample_texts
from barflow.llm.text import text_udf, whole_text
from barflow.sources.tables import create_summary_df


def layout_examples(spark: SparkSession) -> DataFrame:
    """Return the built-in training set (html, main_text). Extend it with pages that the default tree misclassifies."""
    return create_summary_df(spark, labelled_pages(), "html string, main_text string")


def fit_block_tree(
    training_data: DataFrame,
    *,
    max_depth: int = 8,
    min_leaf: int = 4,
    sample_pages: int = 2000,
    sample_bytes: int = 16 << 20,
) -> Tree:
    """Fit a block classifier on at most `sample_pages` rows (html, main_text) with at most `sample_bytes` of HTML.

    A block is labelled as main text if its words appear consecutively in `main_text`, where null is treated as empty.
    Pages without HTML are ignored, and duplicate rows count once. With no pages, the tree keeps every block.
    """
    pages = training_data.select(
        whole_text("html"), coalesce("main_text", lit("")).alias("main_text")
    )
    features = [np.zeros((0, len(FEATURES)))]
    labels = []
    for page in sample_texts(pages, sample_pages, sample_bytes).collect():
        blocks, block_features = text_blocks(page.text)
        expected_text = f" {' '.join(page.main_text.split())} "
        features.append(block_features)
        labels += [f" {block} " in expected_text for block in blocks]
    return grow_tree(np.vstack(features), np.array(labels, bool), max_depth, min_leaf)


def main_text(tree: Tree, html: ColumnOrName = "html") -> Column:
    """Extract the blocks of a full page that `tree` classifies as main text, joined by spaces in document order.

    Character references are decoded, and consecutive whitespace is collapsed to one space. A page that is null, empty
    or has no main text yields an empty string. Malformed HTML is parsed on a best-effort basis.
    """

    def extract(pages: pa.Array) -> pa.Array:
        parsed = [text_blocks(page) for page in pages.to_pylist()]
        features = np.vstack(
            [
                np.zeros((0, len(FEATURES))),
                *(block_features for _, block_features in parsed),
            ]
        )
        predictions = iter(tree.predict(features).tolist())
        return pa.array(
            [" ".join(compress(blocks, predictions)) for blocks, _ in parsed],
            pa.string(),
        )

    return text_udf(extract, "string", html)
