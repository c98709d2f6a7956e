"""Extract the main content of a web page by scoring its DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestor containers. Both
paragraph and container scores are discounted by link density. The highest-scoring container is selected, along with
any siblings that are part of the same article.
"""

from collections.abc import Iterator
from itertools import accumulate, dropwhile, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, arrow_udf

from playtally.llm.columns import to_valid_utf8
from playtally.llm.page_tree import Block, Container, parse_blocks

# Fraction of a paragraph's score added to each ancestor container, innermost first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MAX_ANCESTOR_DEPTH = 16
# These tags are part of a paragraph's own structure, so its score goes to their enclosing container instead.
_PARAGRAPH_PART_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol tbody tfoot thead tr ul".split()
)
_CHARACTERS_PER_POINT = 100
_FULL_PARAGRAPH_LENGTH = 25
_COMMAS = ",，、،"
_ARTICLE_BONUS = 10
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MAX_LINK_DENSITY = 0.5


def with_main_text(
    pages: DataFrame, html_column: str = "html", separator: str = "\n"
) -> DataFrame:
    """Add `blocks`, the article's text blocks in document order, and `text`, those blocks joined by `separator`.

    Character references are decoded and whitespace within a block collapses to one space. The full page is parsed,
    and markup may be malformed or truncated. Null, empty or boilerplate-only pages give no blocks and empty text.
    Pages are processed independently, so there is no shuffle, duplicates get the same result and empty input gives
    empty output. Ties go to the first container. Existing `blocks` and `text` columns are overwritten; other columns
    are preserved.
    """

    @arrow_udf("array<string>")
    def extract_blocks(html_pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_blocks(html.as_py()) for html in html_pages],
            pa.list_(pa.string()),
        )

    with_blocks = pages.withColumn("blocks", extract_blocks(to_valid_utf8(html_column)))
    return with_blocks.withColumn("text", array_join("blocks", separator))


def extract_main_blocks(html: str) -> list[str]:
    """Extract the article's text blocks from one HTML page."""
    if not (blocks := parse_blocks(html.removeprefix("\ufeff"))):
        return []
    scores = _score_containers(blocks)
    best = max(scores, key=scores.get)
    if not scores[best]:
        return []
    # Select the whole enclosing <article>, if any, even when its text is unevenly distributed across sections.
    best = next(
        (ancestor for ancestor in _iter_ancestors(best) if ancestor.tag == "article"),
        best,
    )
    while (
        best.parent
        and (best.parent.first, best.parent.end) == (best.first, best.end)
        and best.tag != "article"
    ):
        best = best.parent
    is_selected = [False] * len(blocks)
    for container in scores:
        if container is best or (
            container.parent is best.parent
            and _is_article_sibling(container, best, scores)
        ):
            is_selected[container.first : container.end] = [True] * (
                container.end - container.first
            )
    return [
        block.text
        for block, selected in zip(blocks, is_selected, strict=True)
        if (selected and (block.is_paragraph or not _has_high_link_density(block)))
        or _is_sibling_paragraph(block, best)
    ]


def _iter_ancestors(container: Container | None) -> Iterator[Container]:
    while container:
        yield container
        container = container.parent


def _score_containers(blocks: list[Block]) -> dict[Container, float]:
    """Score every container that has text. Article-like containers get a bonus if they directly contain paragraphs."""
    raw_scores, bonus_containers = {}, set()
    for block in blocks:
        for container in _iter_ancestors(block.container):
            if container in raw_scores:
                break
            raw_scores[container] = 0.0
        length = len(block.text)
        block_score = (
            min(length / _FULL_PARAGRAPH_LENGTH, 1)
            + length / _CHARACTERS_PER_POINT
            + sum(map(block.text.count, _COMMAS))
        )
        ancestors = _get_scoring_ancestors(block)
        for weight, container in zip(_ANCESTOR_WEIGHTS, ancestors, strict=False):
            raw_scores[container] += (
                weight * block_score * (1 - block.link_length / length)
            )
        if ancestors[0].sounds_like_article and not _has_high_link_density(block):
            bonus_containers.add(ancestors[0])
    text_cumsum = [0, *accumulate(len(block.text) for block in blocks)]
    link_cumsum = [0, *accumulate(block.link_length for block in blocks)]

    def compute_score(node: Container) -> float:
        link_density = (link_cumsum[node.end] - link_cumsum[node.first]) / (
            text_cumsum[node.end] - text_cumsum[node.first]
        )
        return (1 - link_density) * (
            raw_scores[node] + _ARTICLE_BONUS * (node in bonus_containers)
        )

    return {container: compute_score(container) for container in raw_scores}


def _get_scoring_ancestors(block: Block) -> list[Container]:
    """Return the containers that a block's score propagates to, innermost first."""
    ancestors = [
        node
        for node in islice(_iter_ancestors(block.container), _MAX_ANCESTOR_DEPTH)
        if node.tag not in _PARAGRAPH_PART_TAGS
    ]
    # Within an article, treat wrappers around a single paragraph as part of that paragraph.
    outer = list(
        dropwhile(
            lambda node: node.end - node.first == 1 and not node.sounds_like_article,
            ancestors,
        )
    )
    return (
        outer
        if outer and outer[0].sounds_like_article
        else ancestors or [block.container]
    )


def _is_article_sibling(
    sibling: Container, best: Container, scores: dict[Container, float]
) -> bool:
    """Return whether a sibling is part of the article, based on its markup and its score."""
    has_same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
    has_high_score = scores[sibling] >= max(
        _SIBLING_SCORE_RATIO * scores[best], _MIN_SIBLING_SCORE
    )
    if best.tag in ("article", "main"):
        return has_same_markup and has_high_score
    is_part = sibling.tag in _PARAGRAPH_PART_TAGS or (
        has_same_markup and (bool(best.classes) or best.tag == "section")
    )
    return is_part or has_high_score


def _is_sibling_paragraph(block: Block, best: Container) -> bool:
    is_eligible_sibling = block.container is best.parent and best.tag not in (
        "article",
        "main",
    )
    return (
        is_eligible_sibling and block.is_paragraph and not _has_high_link_density(block)
    )


def _has_high_link_density(block: Block) -> bool:
    return block.link_length > _MAX_LINK_DENSITY * len(block.text)
