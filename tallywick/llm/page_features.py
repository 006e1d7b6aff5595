"""DOM node feature extraction for the content model.

A *raw feature* is a small integer per node, such as its tag group or binned link density. Raw features
are combined into *feature crosses*, and each combination of values in a cross has its own weights.
"""

from __future__ import annotations

import math
import re
from itertools import accumulate

import numpy as np

from tallywick.llm.dom import (
    BODY,
    FURNITURE,
    HEAD,
    HEADING_TAGS,
    HIDDEN,
    INLINE_TAGS,
    PAGE_TAG,
    TEXT_TAG,
    Forest,
)

# Tags with the same role share weights. Unlisted tags default to the first group.
_TAG_GROUPS = {
    "box": "div center section tbody thead",
    "text": TEXT_TAG,
    "page": f"{PAGE_TAG} html body",
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": " ".join(sorted(HEADING_TAGS - {"h1"})),
    "paragraph": "p pre blockquote figure figcaption caption address",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table tr",
    "cell": "td th",
    "header": "header",
    "furniture": "aside dialog fieldset footer label menu nav",
    "form": "form",
    "inline": " ".join(sorted(INLINE_TAGS)),
}
GROUP = {name: group_id for group_id, name in enumerate(_TAG_GROUPS)}
_GROUP_OF_TAG = {
    tag: GROUP[name] for name, tags in _TAG_GROUPS.items() for tag in tags.split()
}

_LENGTH_BIN_EDGES = (1, 12, 30, 80, 200, 600, 2000)
_RATIO_BIN_EDGES = (0.001, 0.1, 0.3, 0.6, 0.9)

# Keywords typical of site-wide boilerplate notices.
_BOILERPLATE_PATTERN = re.compile(
    "©|cookie|rights reserved|subscribe|newsletter|advertisement|sponsored"
)
_BOILERPLATE_MAX_CHARS = 300

# Number of possible values for each raw feature.
_FEATURE_CARDINALITIES = {
    **dict.fromkeys(["group", "parent_group", "hints"], 16),
    **dict.fromkeys(
        [
            "length",
            "linked",
            "share",
            "region",
            "opening",
            "by_prose",
            "by_title",
            "by_article",
        ],
        8,
    ),
    **dict.fromkeys(["twins", "links", "paragraphs"], 4),
    **dict.fromkeys(
        [
            "is_text",
            "is_flow",
            "is_leafy",
            "is_head",
            "is_furniture",
            "is_aside",
            "is_notice",
        ],
        2,
    ),
}
_FEATURE_CROSSES = [
    ("group",),
    *(
        ("group", feature)
        for feature in (
            "parent_group",
            "length",
            "linked",
            "share",
            "region",
            "by_prose",
            "by_title",
        )
    ),
    ("hints", "is_furniture"),
    ("is_notice", "length"),
    ("is_aside", "is_text"),
    ("linked", "length", "is_text"),
    ("twins", "opening", "is_leafy"),
    ("by_prose", "region", "is_head", "is_furniture"),
    ("by_prose", "linked", "is_flow"),
    ("by_prose", "length", "is_leafy"),
    ("by_prose", "share", "paragraphs"),
    ("by_title", "share", "is_flow"),
    ("by_title", "by_prose", "is_text"),
    ("by_title", "by_prose", "links"),
    ("by_title", "by_article", "is_text"),
]
_CROSS_SHAPES = [
    [_FEATURE_CARDINALITIES[name] for name in names] for names in _FEATURE_CROSSES
]
*_FIRST_FEATURES, FEATURE_COUNT = accumulate(map(math.prod, _CROSS_SHAPES), initial=0)

RawFeatures = dict[str, np.ndarray]


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return one row of feature indices per node, each less than ``FEATURE_COUNT``."""
    features = extract_markup_features(forest)
    features |= _extract_text_features(forest, features)
    features |= _extract_position_features(forest, features)
    columns = [
        offset
        + np.ravel_multi_index([features[name].astype(int) for name in names], shape)
        for names, shape, offset in zip(
            _FEATURE_CROSSES, _CROSS_SHAPES, _FIRST_FEATURES
        )
    ]
    return np.stack(columns, axis=1).astype(np.int32)


def extract_markup_features(forest: Forest) -> RawFeatures:
    """Extract tag and attribute features. ``is_aside`` flags nodes within boilerplate, such as menus and ads."""
    group = np.array([_GROUP_OF_TAG.get(tag, 0) for tag in forest.tags], int)
    is_text = group == GROUP["text"]
    is_flow = np.isin(
        group, [GROUP[name] for name in ("title", "heading", "paragraph", "inline")]
    )
    # An element with multiple paragraphs and a main region or unlinked title is a page wrapper, regardless of its name.
    is_landmark = (group == GROUP["title"]) & (forest.below(forest.link_chars) == 0) | (
        group == GROUP["main"]
    )
    is_wrapper = (forest.below(is_landmark) > 0) & (
        forest.below(group == GROUP["paragraph"]) > 1
    )
    has_boilerplate_hint = (
        (forest.hints & FURNITURE > 0) | (group == GROUP["form"])
    ) & ~is_wrapper
    is_boilerplate = (
        has_boilerplate_hint
        | (group == GROUP["furniture"])
        | (forest.hints & HIDDEN > 0)
    )
    return {
        "group": group,
        "parent_group": group[_get_parent_indices(forest)],
        "hints": forest.hints,
        "is_text": is_text,
        "is_flow": is_flow,
        "is_leafy": is_flow | is_text,
        "is_head": (group == GROUP["header"]) | (forest.hints & HEAD > 0),
        "is_furniture": is_boilerplate,
        "is_aside": forest.within(is_boilerplate),
    }


def _extract_text_features(forest: Forest, markup: RawFeatures) -> RawFeatures:
    """Extract text statistics for each subtree. ``prose`` is a text node's length excluding links and boilerplate."""
    chars = np.fromiter(map(len, forest.texts), int, len(forest))
    is_candidate = ~markup["is_aside"]
    prose = np.where(is_candidate, chars - forest.link_chars, 0)
    page_prose = forest.below(prose)[forest.roots][forest.pages]
    length_bin = np.digitize(forest.below(chars), _LENGTH_BIN_EDGES)
    link_density_bin = np.digitize(
        forest.below(forest.link_chars) / np.maximum(forest.below(chars), 1),
        _RATIO_BIN_EDGES,
    )
    is_notice = [
        0 < len(text) < _BOILERPLATE_MAX_CHARS
        and bool(_BOILERPLATE_PATTERN.search(text.lower()))
        for text in forest.texts
    ]
    first_text_node = np.minimum.accumulate(
        np.where(chars > 0, np.arange(len(forest)), len(forest) - 1)[::-1]
    )[::-1]
    return {
        "prose": prose,
        "length": length_bin,
        "linked": link_density_bin,
        "share": np.digitize(
            forest.below(prose) / np.maximum(page_prose, 1), _RATIO_BIN_EDGES
        ),
        "is_notice": 2 * forest.below(chars * is_notice) > forest.below(chars),
        "opening": np.where(
            length_bin > 0,
            2 * np.minimum(length_bin[first_text_node], 3)
            + (link_density_bin[first_text_node] > 2),
            0,
        ),
        "links": np.minimum(
            forest.below(
                markup["is_text"]
                & is_candidate
                & (link_density_bin == len(_RATIO_BIN_EDGES))
            ),
            3,
        ),
        "paragraphs": np.minimum(
            forest.below((markup["group"] == GROUP["paragraph"]) & is_candidate), 3
        ),
    }


def _extract_position_features(forest: Forest, features: RawFeatures) -> RawFeatures:
    """Encode node positions relative to content regions, the densest prose and the title, and count similar siblings."""
    group = features["group"]
    prose = features["prose"]
    parents = _get_parent_indices(forest)
    is_region = ~features["is_aside"] & (
        np.isin(group, [GROUP["article"], GROUP["main"]]) | (forest.hints & BODY > 0)
    )
    region_counts = forest.below(is_region)
    in_region = forest.within(is_region)
    in_innermost = forest.within(is_region & (region_counts == 1))
    page_has_region = region_counts[forest.roots][forest.pages] > 0

    containers = np.where(features["is_flow"][parents], parents[parents], parents)
    density = np.bincount(containers, prose * np.where(in_innermost, 4, 1), len(forest))
    is_title = (group == GROUP["title"]) & (forest.below(prose) > 0)
    signatures = (parents * len(GROUP) + group) * 64 + np.minimum(
        forest.ends - np.arange(len(forest)), 63
    )
    _, signature_ids, signature_counts = np.unique(
        signatures, return_inverse=True, return_counts=True
    )
    return {
        "region": np.select(
            [in_innermost, region_counts > 0, in_region, page_has_region], [1, 2, 3, 4]
        ),
        "by_prose": _relation_to_top_node(forest, density),
        "by_title": _relation_to_top_node(
            forest, is_title * (2 + 2 * in_region - forest.within(features["is_head"]))
        ),
        "by_article": _relation_to_top_node(
            forest, (group == GROUP["article"]) * forest.below(prose)
        ),
        "twins": np.minimum(signature_counts[signature_ids], 3),
    }


def _get_parent_indices(forest: Forest) -> np.ndarray:
    """Return each node's parent index, with roots mapped to themselves."""
    return np.where(forest.depths > 0, forest.parents, np.arange(len(forest)))


def _relation_to_top_node(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """Encode each node's relation to the first top-scoring node on its page, or 0 if no score is positive.

    The codes are 1 for the top node, 2 for its ancestors and 3 for its descendants. Other nodes get
    4 (before it) or 5 (after it), or 6 and 7 respectively if they are in its parent's subtree.
    """
    nodes = np.arange(len(forest))
    top_node = np.lexsort((-scores, forest.pages))[forest.roots][forest.pages]
    parent = _get_parent_indices(forest)[top_node]
    in_parent_subtree = (nodes > parent) & (nodes < forest.ends[parent])
    is_ancestor = (nodes < top_node) & (forest.ends > top_node)
    is_descendant = (nodes > top_node) & (nodes < forest.ends[top_node])
    return np.select(
        [scores[top_node] <= 0, nodes == top_node, is_ancestor, is_descendant],
        range(4),
        4 + 2 * in_parent_subtree + (nodes > top_node),
    )
