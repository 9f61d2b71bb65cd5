"""Article extraction for a single page, using its markup and how many neighboring pages share each line."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from followgraph.llm.html_lines import Element, read_lines

MAX_LINK_DENSITY = 0.8
HEADLINE_BONUS = 8
PARAGRAPH_CHARS = 40

PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# Structural elements that appear inside an article.
ARTICLE_INNER_TAGS = frozenset("blockquote dd dl figure header hgroup li ol ul".split())


class _CandidateLine(NamedTuple):
    """A line that the markup doesn't flag as boilerplate, with the fraction of neighboring pages that contain it."""

    number: int
    text: str
    block: Element
    link_share: float
    shared: float

    @property
    def own_chars(self) -> float:
        return (
            0.0
            if self.block.doubtful
            else len(self.text) * (1 - self.link_share) * (1 - self.shared)
        )


def _find_headline(title: str, lines: Sequence[_CandidateLine]) -> int | None:
    """Return the index of the likeliest headline: a page-specific h1, or an h2 or h3 whose text is in the title."""

    def is_heading(line: _CandidateLine) -> bool:
        is_candidate = line.block.name == "h1" or (
            line.block.name in ("h2", "h3") and line.text in title
        )
        return is_candidate and line.shared < 1 and line.link_share < MAX_LINK_DENSITY

    def score_headline(i: int) -> tuple[bool, int]:
        return lines[i].block.article is not None, len(lines[i].text) * (
            lines[i].text in title
        )

    return max(
        (i for i, line in enumerate(lines) if is_heading(line)),
        key=score_headline,
        default=None,
    )


def _find_container(block: Element, line_count: int) -> Element:
    """Return the candidate article container for a block with ``line_count`` lines."""
    if block.article:
        return block.article
    if block.name in ("td", "body", "") or (line_count > 1 and block.name == "div"):
        return block
    container = block.parent.block
    while container.name in ARTICLE_INNER_TAGS or (
        container.name == "div" and container.chars == block.chars
    ):
        container = container.parent.block
    return container


def _find_main_content(
    title: str, lines: Sequence[_CandidateLine]
) -> tuple[Element, list[_CandidateLine]]:
    """Return the container near the headline with the most page-specific text, and its lines plus the headline."""
    headline = _find_headline(title, lines)
    containers = {
        block: _find_container(block, count)
        for block, count in Counter(line.block for line in lines).items()
    }
    groups = defaultdict(list)
    for i, line in enumerate(lines):
        container = containers[line.block]
        # An article may span several elements, so sections or siblings with the same class count as one container.
        is_multipart = (
            container.classes or container.name == "section"
        ) and not container.article
        groups[
            (container.parent, container.slot) if is_multipart else container
        ].append(i)
    paragraphs_before = list(
        accumulate((line.own_chars >= PARAGRAPH_CHARS for line in lines), initial=0)
    )

    def score_group(indices: list[int]) -> tuple[bool, float]:
        """Rank a group by whether both the markup and the headline point to it, then by weighted text length."""
        own_chars = sum(lines[i].own_chars for i in indices if i != headline)
        article = lines[indices[0]].block.article
        if indices == [headline]:
            return article is not None and article.name != "main", 0.0
        if headline is None or headline in indices:
            return article is not None, own_chars * HEADLINE_BONUS
        distance = (
            paragraphs_before[indices[0]] - paragraphs_before[headline + 1]
            if indices[0] > headline
            else len(lines)
        )
        return False, own_chars * (HEADLINE_BONUS if article else 1) / (1 + distance)

    selected = [
        containers[lines[i].block] for i in max(groups.values(), key=score_group)
    ]
    first = min(element.number for element in selected)
    last = max(element.last for element in selected)
    return selected[0], [
        line
        for i, line in enumerate(lines)
        if first <= line.block.number <= last or i == headline
    ]


def _find_menu_lines(
    container: Element, lines: Sequence[_CandidateLine]
) -> Iterator[_CandidateLine]:
    """Yield the link lines of a container with high link density.

    Each suspected boilerplate element is evaluated separately, as is each section of a body with no article container.
    """
    lines_by_section = defaultdict(list)
    section = container
    for line in lines:
        if container.name in ("body", "") and (
            section is container
            or not section.number <= line.block.number <= section.last
        ):
            section = line.block
            while section is not container and section.parent not in (container, None):
                section = section.parent
        lines_by_section[line.block.doubtful or section].append(line)
    for group in lines_by_section.values():
        if (
            sum(len(line.text) * (line.link_share - MAX_LINK_DENSITY) for line in group)
            >= 0
        ):
            yield from (
                line
                for line in group
                if line.block.name not in PROSE_TAGS
                and line.link_share >= MAX_LINK_DENSITY
            )


def _extract_article_lines(
    title: str, candidates: Sequence[_CandidateLine]
) -> dict[int, str]:
    container, content_lines = _find_main_content(title, candidates)
    menu_lines = set(_find_menu_lines(container, content_lines))
    content_slots = {line.block.slot for line in content_lines if not line.shared}
    # An element whose name suggests boilerplate is confirmed as such if it has a line found on every neighboring page.
    confirmed_boilerplate = {
        line.block.doubtful
        for line in content_lines
        if line.block.doubtful and line.shared == 1
    }

    def should_keep(line: _CandidateLine) -> bool:
        block = line.block
        if line in menu_lines or block.doubtful in confirmed_boilerplate:
            return False
        # A shared line in the same slot as the article's paragraphs may be real content that other articles repeat.
        has_article_markup = block.name == "h1" or (
            block.article is not None and block.article.name == "article"
        )
        is_prose = (
            has_article_markup
            or block.slot in content_slots
            or (block.name in PROSE_TAGS and not block.classes)
        )
        return not line.shared or (is_prose and line.shared < 1)

    return {line.number: line.text for line in content_lines if should_keep(line)}


def article_text(
    html: str, witnesses: int = 0, votes: Sequence[int] | None = None
) -> tuple[str, int]:
    """Return the space-joined article lines, and how many lines ``votes`` removed that markup alone would have kept.

    ``witnesses`` is the number of neighboring pages, and ``votes[i]`` is how many of them contain line ``i``. Lines
    that the markup flags as boilerplate aren't indexed.
    """
    title, lines = read_lines(html)
    unflagged = (line for line in lines if not line.block.furniture)
    if not (
        candidates := [
            _CandidateLine(i, line.text, line.block, line.link_share, 0.0)
            for i, line in enumerate(unflagged)
        ]
    ):
        return "", 0
    article_lines = baseline_lines = _extract_article_lines(title, candidates)
    if votes:
        article_lines = _extract_article_lines(
            title,
            [
                line._replace(shared=votes[line.number] / witnesses)
                for line in candidates
            ],
        )
    return " ".join(article_lines.values()), len(
        baseline_lines.keys() - article_lines.keys()
    )
