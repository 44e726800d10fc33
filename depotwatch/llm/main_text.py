"""Extract the main text of web pages using tag-path ratios.

The blocks of an article share a few root-to-leaf tag paths, which have far more text and punctuation per block than
the paths of menus and teasers. See Wu et al., "Web News Extraction via Path Ratios", 2013.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import pairwise
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame

from depotwatch.llm.batches import map_texts
from depotwatch.llm.html_blocks import HEADINGS, Block, Path, split_page

# Punctuation that ends a sentence or clause in Latin, CJK, Arabic and Devanagari scripts.
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
_SUBHEADINGS = HEADINGS - {"h1"}
_PROSE_TAGS = HEADINGS.union("blockquote dl figure ol p pre table ul".split())
# Decay factor applied per ancestor level when a path's ratio propagates to neighbouring paths.
_DECAY = 0.4
# Cumulative multipliers for paths inside <article> or <main>, and inside the headline's container.
_ARTICLE_WEIGHT = 8
_HEADLINE_WEIGHT = 4
_MAX_LINK_DENSITY = 0.7


@dataclass(slots=True)
class _PathStats:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    holders: set[int] = field(default_factory=set)


def extract_main_text(
    pages: DataFrame, threshold: float = 0.25, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article, excluding menus, ads, forms, comments and other boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with a blank line. A tag path counts as content if it scores at least ``threshold`` times the page's top score.

    Each page is parsed in full and independently, without a shuffle, so duplicate rows get the same result and empty
    input yields empty output. A page that is null, empty or has no article yields an empty string. Malformed HTML is
    parsed on a best-effort basis. Input columns are preserved, except that ``text`` is overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_main_text(html, threshold) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return map_texts(pages, html_col, extract_batch, "text", "string")


def _main_text(html: str, threshold: float) -> str:
    paths, blocks = split_page(html)
    scores = _path_scores(paths, blocks)
    min_score = threshold * max(scores.values(), default=0)
    content_paths = {path_id for path_id, score in scores.items() if score >= min_score}
    # Headlines are short and often isolated, so use a lower threshold, or none if content follows directly.
    for block, next_block in pairwise(blocks):
        if paths[block.path].tag == "h1":
            if (
                next_block.path in content_paths
                or _HEADLINE_WEIGHT * scores.get(block.path, -1) >= min_score
            ):
                content_paths.add(block.path)
        elif (
            paths[block.path].tag in _SUBHEADINGS
            and next_block.path in content_paths
            and next_block.holder == block.holder
        ):
            # A subheading that is a link has no score of its own.
            content_paths.add(block.path)
    return "\n\n".join(block.text for block in blocks if block.path in content_paths)


def _path_scores(paths: list[Path], blocks: list[Block]) -> dict[int, float]:
    """Score paths by their smoothed text and punctuation ratios, skipping those with no text or a high link density.

    A ratio is the geometric mean of a path's total and its mean per block. If a path is one of several fields in
    repeated records, such as comments and teasers, the total is averaged per record. Each ratio is normalised by the
    page maximum, and the lower of the two is the score.
    """
    path_stats: dict[int, _PathStats] = {}
    for block in blocks:
        stats = path_stats.setdefault(block.path, _PathStats())
        stats.blocks += 1
        stats.holders.add(block.holder)
        stats.chars += len(block.text)
        stats.link_chars += block.link_chars
        stats.punctuation += len(_PUNCTUATION.findall(block.text))
    candidates = {
        path_id: stats
        for path_id, stats in path_stats.items()
        if stats.link_chars <= _MAX_LINK_DENSITY * stats.chars
        or paths[path_id].tag == "h1"
    }
    field_counts = Counter(
        [*path_stats, *(paths[path_id].parent for path_id in path_stats)]
    )
    record_counts = {
        path_id: len(stats.holders) if field_counts[paths[path_id].parent] > 1 else 1
        for path_id, stats in candidates.items()
    }
    divisors = {
        path_id: sqrt(stats.blocks * record_counts[path_id])
        for path_id, stats in candidates.items()
    }
    text_ratios = {
        path_id: (stats.chars - stats.link_chars) / divisors[path_id]
        for path_id, stats in candidates.items()
    }
    punct_ratios = {
        path_id: (1 + stats.punctuation) / divisors[path_id]
        for path_id, stats in candidates.items()
    }
    weights = _markup_weights(paths, text_ratios)
    factors = _propagation_factors(paths, path_stats)
    text_ratios, punct_ratios = (
        _smooth(paths, ratios, weights, factors)
        for ratios in (text_ratios, punct_ratios)
    )
    max_text_ratio = max(text_ratios)
    max_punct_ratio = max(punct_ratios)
    return {
        path_id: min(
            text_ratios[path_id] / max_text_ratio,
            punct_ratios[path_id] / max_punct_ratio,
        )
        for path_id in candidates
        if text_ratios[path_id] > 0
    }


def _markup_weights(paths: list[Path], text_ratios: dict[int, float]) -> list[int]:
    """Weight each path by its markup. A headline counts only inside an article or next to substantial text."""
    subtree_max = [text_ratios.get(path_id, 0) for path_id in range(len(paths))]
    for path_id in range(len(paths) - 1, 0, -1):
        subtree_max[paths[path_id].parent] = max(
            subtree_max[paths[path_id].parent], subtree_max[path_id]
        )
    weights = [1] * len(paths)
    article_roots = [0] * len(paths)
    for path_id, path in enumerate(paths):
        article_roots[path_id] = (
            path_id if path.tag in ("article", "main") else article_roots[path.parent]
        )
    headline_containers = {
        article_roots[path_id] or paths[path_id].parent
        for path_id in text_ratios
        if paths[path_id].tag == "h1"
    }
    for path_id, path in enumerate(paths):
        has_headline_boost = path_id in headline_containers and (
            article_roots[path_id]
            or _HEADLINE_WEIGHT * subtree_max[path_id] >= subtree_max[0]
        )
        weights[path_id] = (
            _HEADLINE_WEIGHT if has_headline_boost else weights[path.parent]
        )
    return [
        weight * (_ARTICLE_WEIGHT if article_root else 1)
        for weight, article_root in zip(weights, article_roots, strict=True)
    ]


def _propagation_factors(
    paths: list[Path], path_stats: dict[int, _PathStats]
) -> list[float]:
    """Return the fraction of each path's pooled ratio that propagates to its parent.

    The factor is 1 within an <article>, through a single-block wrapper, and from a section with a subheading to the
    headline's container. It is 0 at the outermost <article> or a <main>, and ``_DECAY`` otherwise.
    """
    headline_containers = {path.parent for path in paths if path.tag == "h1"}
    sections = {
        path.parent
        for path in paths
        if path.tag in _SUBHEADINGS and paths[path.parent].parent in headline_containers
    }
    block_counts = [
        path_stats[path_id].blocks if path_id in path_stats else 0
        for path_id in range(len(paths))
    ]
    for path_id in range(len(paths) - 1, 0, -1):
        block_counts[paths[path_id].parent] += block_counts[path_id]
    in_article, factors = [False] * len(paths), []
    for path_id, path in enumerate(paths):
        in_article[path_id] = path.tag == "article" or in_article[path.parent]
        if path.tag in ("article", "main") and not in_article[path.parent]:
            factors.append(0)
        else:
            factors.append(
                1
                if in_article[path_id]
                or path_id in sections
                or block_counts[path.parent] == 1
                else _DECAY
            )
    return factors


def _smooth(
    paths: list[Path],
    ratios: dict[int, float],
    weights: list[int],
    factors: list[float],
) -> list[float]:
    """Propagate ratios through the path tree so that surrounding prose boosts headings, lists and tables.

    Ratios are max-pooled towards the root with decay, and each path then inherits the largest pooled value of its
    ancestors. The page-level value propagates only to prose outside containers.
    """
    pooled = [weight * ratios.get(path_id, 0) for path_id, weight in enumerate(weights)]
    for path_id in range(len(paths) - 1, 0, -1):
        pooled[paths[path_id].parent] = max(
            pooled[paths[path_id].parent], factors[path_id] * pooled[path_id]
        )
    for path_id, path in enumerate(paths):
        if path.tag in _PROSE_TAGS or paths[path.parent].tag not in ("html", "body"):
            pooled[path_id] = max(pooled[path_id], pooled[path.parent])
    return pooled
