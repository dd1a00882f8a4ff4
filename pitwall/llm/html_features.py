"""Features for the block classifier, based on Kohlschütter, Fankhauser and Nejdl (2010)."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate

from pitwall.llm.html_blocks import ARTICLE, MAIN, Block, Element, Page

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_furniture",
    "is_title",
    "in_article",
    "in_core",
    "has_notice_words",
)

_NOTICE = re.compile(
    r"©|\b(?:cookies|all rights reserved|privacy policy|terms of (?:use|service)|newsletter"
    r"|subscribe|sign (?:in|up)|log in|advertisement|sponsored|share this|read more|powered by)\b"
)
_MAX_NOTICE_WORDS = 40
# Without a count, "Responses" and "Replies" are ordinary section headings.
_COMMENTS = re.compile(
    r"(?!(?:responses|replies):?$)"
    r"(?:\d+ )?(?:(?:reader |user )?comments?|responses|replies|kommentare|commentaires"
    r"|comentarios|leave a (?:reply|comment))(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_ARTICLE_SHARE = 0.3
_TITLE_BONUS = 4
_MIN_LEAD_WORDS = 12
_MIN_BODY_WORDS = 30


def extract_block_features(page: Page) -> list[tuple[float, ...]]:
    """Compute the :data:`FEATURES` of each block.

    ``in_furniture`` flags boilerplate: elements marked up as menus, adverts or similar, and comment
    threads under a heading such as "3 comments". Boilerplate is excluded from the article and the
    main content element. ``in_core`` is 2 for that element's direct paragraphs and 1 for blocks
    nested deeper in it.
    """
    blocks = page.blocks
    non_link_words = [block.words * (1 - block.link_density) for block in blocks]
    boilerplate_flags = _flag_comment_blocks(
        page, non_link_words, _flag_boilerplate_blocks(page, non_link_words)
    )
    content_words = [
        0 if is_boilerplate else words
        for words, is_boilerplate in zip(non_link_words, boilerplate_flags, strict=True)
    ]
    in_article = _flag_article_blocks(page, content_words)
    main_range = _find_main_content_range(
        page,
        [
            words * (flag >= 0)
            for words, flag in zip(content_words, in_article, strict=True)
        ],
    )

    def get_main_content_level(index: int, container: Element) -> int:
        if container.blocks == main_range:
            return 2
        # If the main text sits directly at page level, nested divs are not part of it.
        return int(
            index in main_range
            and not (len(main_range) == len(blocks) and container.tag == "div")
        )

    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    return [
        (
            *padded_stats[index + 1],
            *padded_stats[index],
            *padded_stats[index + 2],
            block.heading > 0,
            is_boilerplate,
            block.heading == 1 and content_words[index] > 0,
            -1 if is_boilerplate else in_article[index],
            0 if is_boilerplate else get_main_content_level(index, block.container),
            block.words <= _MAX_NOTICE_WORDS
            and bool(_NOTICE.search(block.text.lower())),
        )
        for index, (block, is_boilerplate) in enumerate(
            zip(blocks, boilerplate_flags, strict=True)
        )
    ]


def _flag_comment_blocks(
    page: Page, non_link_words: list[float], flags: list[bool]
) -> list[bool]:
    """Extend ``flags`` to comment counts ("3 comments") and comment sections below the body.

    The body may still follow a byline or a lead, so the longest preceding paragraph does not count
    towards the body length. A single preceding sentence suffices only for a standalone section.
    """
    cumulative_words = [
        0,
        *accumulate(
            0 if flag else n for n, flag in zip(non_link_words, flags, strict=True)
        ),
    ]
    flags = flags.copy()
    preceding_words = 0.0
    max_block_words = 0.0
    has_sentence = False
    text_container = None
    for index, (block, words) in enumerate(
        zip(page.blocks, non_link_words, strict=True)
    ):
        if flags[index] or not words or block.element.tag in ("td", "th", "li"):
            continue
        if _COMMENTS.fullmatch(block.text):
            flags[index] = has_count = any(map(str.isdigit, block.text))
            has_body = preceding_words - max_block_words >= _MIN_BODY_WORDS
            if block.heading and (
                has_body or (has_sentence and _is_standalone_section(page, index))
            ):
                end = _find_section_end(page, index)
                if has_count or not _main_text_continues(
                    block, text_container, end, cumulative_words
                ):
                    flags[index:end] = [True] * (end - index)
        elif block.heading == 1:
            preceding_words = 0.0
            max_block_words = 0.0
            has_sentence = False
        elif not block.heading:
            preceding_words = preceding_words + words
            max_block_words = max(max_block_words, words)
            text_container = block.container
            has_sentence |= block.text.endswith((".", "!", "?"))
    return flags


def _is_standalone_section(page: Page, index: int) -> bool:
    """Check if a heading starts a non-content container whose first entry has its own container."""
    container = page.blocks[index].container
    starts_section = (
        (container.is_furniture or container.rank < MAIN)
        and container.first == index
        and len(container.blocks) > 1
    )
    return starts_section and page.blocks[index + 1].container is not container


def _find_section_end(page: Page, index: int) -> int:
    """Where a heading's container ends, or the next heading of its level or a higher one stands."""
    level = page.blocks[index].heading
    container_end = page.blocks[index].container.last
    return next(
        (
            i
            for i in range(index + 1, container_end)
            if 0 < page.blocks[i].heading <= level
        ),
        container_end,
    )


def _main_text_continues(
    heading: Block, text_container: Element, end: int, cumulative_words: list[float]
) -> bool:
    """Check if main text follows the section, or its heading is one word in the text container."""
    section = heading.container
    in_text_container = section is text_container
    if in_text_container and heading.words == 1:
        return True
    enclosing = section if in_text_container else section.parent or section
    in_main_content = (
        in_text_container or enclosing.rank >= MAIN or section.tag == "section"
    )
    return (
        in_main_content
        and cumulative_words[enclosing.last] - cumulative_words[end] >= _MIN_LEAD_WORDS
    )


def _flag_boilerplate_blocks(page: Page, non_link_words: list[float]) -> list[bool]:
    """Flag the blocks inside boilerplate elements, ignoring elements that wrap the whole page."""
    cumulative_words = [0, *accumulate(non_link_words)]
    cumulative_titles = [
        0,
        *accumulate(int(block.heading == 1) for block in page.blocks),
    ]
    cumulative_ranked = [
        0,
        *accumulate(min(block.element.rank, 1) for block in page.blocks),
    ]

    def is_page_wrapper(element: Element) -> bool:
        word_count, title_count, ranked_count = (
            totals[element.last] - totals[element.first]
            for totals in (cumulative_words, cumulative_titles, cumulative_ranked)
        )
        return (
            element.tag in ("div", "form", "section", "table")
            and 2 * word_count > cumulative_words[-1]
            and 2 * ranked_count >= cumulative_ranked[-1]
            and (title_count > 0 or (cumulative_titles[-1] == 0 and ranked_count > 0))
        )

    depth_deltas = [0] * len(cumulative_words)
    for element in page.furniture:
        if not is_page_wrapper(element):
            depth_deltas[element.first] += 1
            depth_deltas[element.last] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _flag_article_blocks(page: Page, content_words: list[float]) -> list[int]:
    """Return 1 for blocks inside the marked-up article and -1 outside, or 0 if there is none."""
    for rank in (ARTICLE, MAIN):
        indices = [
            index
            for index, block in enumerate(page.blocks)
            if block.element.rank >= rank
        ]
        has_title = any(
            page.blocks[index].heading == 1 and content_words[index]
            for index in indices
        )
        body_words = sum(
            content_words[index] for index in indices if not page.blocks[index].heading
        )
        if body_words > (0 if has_title else _ARTICLE_SHARE * sum(content_words)):
            return [1 if block.element.rank >= rank else -1 for block in page.blocks]
    return [0] * len(page.blocks)


def _find_main_content_range(page: Page, content_words: list[float]) -> range:
    """Return the block range of the element with the highest weighted content word count.

    Direct paragraphs have full weight. Those one level down have half weight, or full weight if
    they are in a section. The score is boosted if the element directly contains a title or the
    lead paragraph after one.
    """
    direct_words: Counter[range] = Counter()
    nested_words: Counter[range] = Counter()
    boosted_ranges, after_title = set(), False
    for block, words in zip(page.blocks, content_words, strict=True):
        container = block.container
        if block.heading == 1 and words:
            boosted_ranges.add(container.blocks)
            after_title = True
        elif not block.heading:
            direct_words[container.blocks] += words
            if container.parent and container.parent.blocks != container.blocks:
                nested_words[container.parent.blocks] += words / (
                    1 if container.tag == "section" else 2
                )
            if after_title and words >= _MIN_LEAD_WORDS:
                boosted_ranges.add(container.blocks)
                after_title = False

    def score(blocks: range) -> float:
        return (direct_words[blocks] + nested_words[blocks]) * (
            _TITLE_BONUS if blocks in boosted_ranges else 1
        )

    return max([*direct_words, *nested_words], key=score, default=range(0))
