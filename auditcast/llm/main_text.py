"""Main content extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu 2013).

An article's blocks share a few root-to-leaf tag paths, which have high text and punctuation counts, both in total
and per block. These four features are smoothed over neighbouring paths, so that headings, lists and tables are
boosted by nearby paragraphs. They are then combined into one score and compared with the page's top-scoring path.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from auditcast.llm.html_blocks import HEADING_TAGS, TextBlock, TagPath, parse_blocks
from auditcast.llm.texts import map_texts

PUNCTUATION_PATTERN = re.compile("[.,;:!?。，、；：！？،؟।]")
# Decay factors for propagating features between an element and its parent: close to 1 within running text, low
# across an article boundary, and 0.5 for a generic container.
TEXT_STRUCTURE_TAGS = "blockquote caption dd details dl dt figcaption figure header hgroup li ol p pre section summary"
TABLE_STRUCTURE_TAGS = "table tbody td tfoot th thead tr ul"
DECAY_BY_TAG = dict.fromkeys(
    [*TEXT_STRUCTURE_TAGS.split(), *TABLE_STRUCTURE_TAGS.split(), *HEADING_TAGS], 0.98
)
DECAY_BY_TAG |= {"article": 0.1, "main": 0.1}
CONTAINER_DECAY = 0.5
# Weight of paths outside the region that the page marks up as its article.
OUTSIDE_WEIGHT = 0.1
MAX_LINK_DENSITY = 0.6


def extract_main_text(html: Column | str, min_share: float = 0.4) -> Column:
    """Extract a full page's article, one block per line, decoding character references and collapsing whitespace.

    A path counts as content if it scores at least ``min_share`` of the top score and its text isn't mostly links.
    Scripts, styles, hidden elements and anything marked as a menu, header, footer, sidebar, notice, advert, form or
    comment are excluded. Unclosed and stray tags are tolerated. Returns ``""`` for a null page or one with no content.
    """

    def extract_batch(pages: pa.Array) -> list[str]:
        return [extract_page_text(page, min_share) for page in pages.to_pylist()]

    return map_texts(html, extract_batch, "string")


def extract_page_text(html: str, min_share: float = 0.4) -> str:
    """Extract the main text of a single page. See :func:`extract_main_text`."""
    paths, blocks = parse_blocks(html)
    if not blocks:
        return ""
    n_blocks, n_chars, n_linked, n_punct = _totals_by_path(paths, blocks)
    text_len = n_chars - n_linked
    punct = n_punct + (n_blocks > 0)
    per_block = 1 / np.maximum(n_blocks, 1)
    features = (
        np.column_stack([text_len, text_len * per_block, punct, punct * per_block])
        * _weights(paths, text_len)[:, None]
    )
    # Text directly inside a generic container gains less from smoothing than text with article markup.
    smoothing_weights = np.array(
        [CONTAINER_DECAY if path.tag in ("div", "body") else 1.0 for path in paths]
    )
    scores = np.maximum(
        features, _smooth(paths, features) * smoothing_weights[:, None]
    ).prod(axis=1) ** (1 / features.shape[1])
    is_heading = np.array([path.tag in HEADING_TAGS for path in paths])
    is_content = (scores >= min_share * scores.max()) & (
        (n_linked <= MAX_LINK_DENSITY * n_chars) | is_heading
    )
    return "\n".join(block.text for block in blocks if is_content[block.path])


def _totals_by_path(paths: list[TagPath], blocks: list[TextBlock]) -> np.ndarray:
    totals = np.zeros((len(paths), 4))
    block_stats = [
        (
            1,
            len(block.text),
            block.n_linked,
            len(PUNCTUATION_PATTERN.findall(block.text)),
        )
        for block in blocks
    ]
    np.add.at(totals, [block.path for block in blocks], block_stats)
    return totals.T


def _weights(paths: list[TagPath], text_len: np.ndarray) -> np.ndarray:
    """Return path weights, down-weighting paths outside ``article`` (falling back to ``main``, then the ``h1`` parent)."""
    articles, mains = (
        {idx for idx, path in enumerate(paths) if path.tag == tag}
        for tag in ("article", "main")
    )
    h1_parents = {
        path.parent
        for idx, path in enumerate(paths)
        if path.tag == "h1" and text_len[idx]
    }
    for scope in (articles, mains, h1_parents):
        in_scope = np.zeros(len(paths), bool)
        for idx, path in enumerate(paths):
            in_scope[idx] = idx in scope or (idx > 0 and in_scope[path.parent])
        if text_len[in_scope].any():
            return np.where(in_scope, 1.0, OUTSIDE_WEIGHT)
    return np.ones(len(paths))


def _smooth(paths: list[TagPath], features: np.ndarray) -> np.ndarray:
    """Propagate feature maxima up and then down the path tree, applying a decay factor at each edge."""
    smoothed = features.copy()
    edges = [
        (idx, path.parent, DECAY_BY_TAG.get(path.tag, CONTAINER_DECAY))
        for idx, path in enumerate(paths)
    ][1:]
    for child, parent, decay in reversed(edges):
        smoothed[parent] = np.maximum(smoothed[parent], decay * smoothed[child])
    for child, parent, decay in edges:
        smoothed[child] = np.maximum(smoothed[child], decay * smoothed[parent])
    return smoothed
