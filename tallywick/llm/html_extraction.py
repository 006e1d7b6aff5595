"""Main text extraction from web pages, using a graphical model over each page's DOM tree.

Every node is in one of three states: boilerplate, a wrapper around the article, or content. Node
features determine the unary potentials, and a learned pairwise potential links each node to its
parent. As a result, a long comment is dropped with its thread, and a short heading is kept with its
article. A text block is extracted if its marginal probability of being content meets a threshold.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.arrays import map_texts, sanitize_utf8
from tallywick.llm.dom import Forest
from tallywick.llm.page_features import (
    FEATURE_COUNT,
    GROUP,
    extract_markup_features,
    extract_node_features,
)
from tallywick.llm.training import SampleLimit, fit_in_task, hash_sample_predicate
from tallywick.llm.tree_model import TreeModel, Trees

BOILERPLATE, WRAPPER, CONTENT = range(3)

SAMPLE_LIMIT = SampleLimit(rows=3000, text_bytes=16 * 1024 * 1024)

_BATCH_PAGES = 128
_CHUNK_BYTES = 1024 * 1024


def label_by_markup(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Weakly label pages that have exactly one ``<article>``, returning ``html`` and the article's text ``blocks``."""

    def extract_article_blocks(html_batch: pa.Array) -> pa.Array:
        forest = Forest.parse(np.asarray(html_batch))
        markup = extract_markup_features(forest)
        is_candidate = ~markup["is_aside"]
        is_article = is_candidate & (markup["group"] == GROUP["article"])
        has_one_article = forest.below(is_article)[forest.roots][forest.pages] == 1
        return pa.array(
            forest.blocks(forest.within(is_article) & is_candidate & has_one_article),
            pa.list_(pa.string()),
        )

    blocks = map_texts(
        pages[html], extract_article_blocks, "array<string>", _CHUNK_BYTES
    )
    return pages.select(pages[html].alias("html"), blocks.alias("blocks")).filter(
        F.size("blocks") > 0
    )


def train_extractor(
    labelled: DataFrame, sample: SampleLimit = SAMPLE_LIMIT, steps: int = 500
) -> TreeModel:
    """Fit a model to a bounded ``sample`` of pages, given as ``html`` and the ``blocks`` of their main text.

    A block is the text between two block-level tags, with whitespace collapsed to single spaces.
    Nulls are treated as empty. A model trained on no pages extracts nothing.
    """
    pages = labelled.select(
        sanitize_utf8("html").alias("text"),
        F.coalesce("blocks", F.array()).alias("label"),
    )
    sampled_pages = pages.filter(hash_sample_predicate(pages, sample)).distinct()
    return TreeModel(*fit_in_task(sampled_pages, partial(_fit, steps=steps)))


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5, *, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks in order, joined by single spaces.

    Character references are decoded. Scripts, styles, comments and form controls are always excluded.
    Null pages and pages without content yield an empty string. Malformed markup is parsed best-effort.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        forest = Forest.parse(np.asarray(html_batch))
        marginals, _ = model.marginals(_build_trees(forest))
        return pa.array(
            map(" ".join, forest.blocks(marginals[:, CONTENT] >= threshold)),
            pa.string(),
        )

    return pages.withColumn(
        "text", map_texts(html, extract_batch, "string", _CHUNK_BYTES)
    )


def _fit(
    pages: pa.Array, labels: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    batches = []
    for start in range(0, len(pages), _BATCH_PAGES):
        forest = Forest.parse(np.asarray(pages[start : start + _BATCH_PAGES]))
        content_blocks = [
            set(blocks) for blocks in labels[start : start + _BATCH_PAGES]
        ]
        is_content = np.array(
            [
                bool(text) and text in content_blocks[page]
                for text, page in zip(forest.texts, forest.pages)
            ]
        )
        batches.append((_build_trees(forest), _label_node_states(forest, is_content)))
    model = TreeModel(np.zeros((FEATURE_COUNT, 3)), np.zeros((2, 3, 3)))
    model.fit(batches, steps, rate=0.1, decay=1e-3)
    return model.unary, model.pairwise


def _label_node_states(forest: Forest, is_content: np.ndarray) -> np.ndarray:
    """Label each node. The innermost element containing all content is the article; its ancestors are wrappers."""
    content_counts = forest.below(is_content)
    has_all_content = (
        (content_counts > 0)
        & (content_counts == content_counts[forest.roots][forest.pages])
        & ~is_content
    )
    return np.select(
        [forest.below(has_all_content) > 1, content_counts > 0],
        [WRAPPER, CONTENT],
        BOILERPLATE,
    )


def _build_trees(forest: Forest) -> Trees:
    """Build the model input. Edges to text nodes use separate pairwise potentials."""
    return Trees(
        forest.parents,
        forest.depths,
        np.array(list(map(bool, forest.texts)), int),
        extract_node_features(forest),
    )
