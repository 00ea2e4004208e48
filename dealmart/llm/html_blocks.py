"""Flatten a web page into text blocks in a single linear scan that tolerates malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Elements with an optional end tag, mapped to the start tags that close them. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})

# Keywords in a class, id or role attribute that indicate an element's purpose.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_ARTICLE_NAME = re.compile(r"(?i)(article|story|post|entry)([-_]*(body|content|text))?")
_MAIN_NAME = re.compile(r"(?i)main|(main[-_]*|page[-_]*)?content")
_STATE_NAME = re.compile(r"(?i)(has|no|with|without|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_MARKUP = re.compile(
    r"""
      <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < (script|style|title|textarea|noscript|iframe|noembed|noframes) (?=[\s/>]) .*? (?: </\1 (?:[\s/][^>]*)? > | \Z )
    | < (?P<end>/)? (?P<tag>[a-z][^\s/>]*) (?P<attributes> (?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )* ) >?
    | < [!?/] [^>]* >?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_MAIN, _ARTICLE = 1, 2


class Block(NamedTuple):
    """Text between two block tags. The markup sets ``zone``: "article", "furniture" (boilerplate) or "other"."""

    text: str
    tag: str
    zone: str
    words: int
    linked_words: int


class _Context(NamedTuple):
    """Parser state from the open elements. ``furniture`` is the start offset of the nearest boilerplate ancestor."""

    element: str = ""
    block: str = "body"
    linked: bool = False
    unread: bool = False
    level: int = 0
    furniture: int | None = None
    may_wrap_page: bool = False


def flatten(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    stack, open_tags = [_Context()], Counter()
    fragments: list[tuple[str, _Context]] = []
    blocks: list[tuple[Block, _Context]] = []

    def flush_block() -> None:
        if words := "".join(text for text, _ in fragments).split():
            context = next(context for text, context in fragments if text.strip())
            linked = sum(
                len(text.split()) for text, context in fragments if context.linked
            )
            blocks.append(
                (
                    Block(
                        " ".join(words),
                        context.block,
                        "other",
                        len(words),
                        min(linked, len(words)),
                    ),
                    context,
                )
            )
        fragments.clear()

    def add_text(text: str) -> None:
        if text and not stack[-1].unread:
            fragments.append((_decode_entities(text), stack[-1]))

    def close_element(tag: str) -> None:
        remaining = open_tags[tag] - 1
        while open_tags[tag] > max(remaining, 0):
            open_tags[stack.pop().element] -= 1

    position = 0
    for match in _MARKUP.finditer(html):
        add_text(html[position : match.start()])
        position, tag = match.end(), (match["tag"] or "").lower()
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        if tag in ("", "br"):
            add_text(tag and " ")
            continue
        if is_block and not stack[-1].unread:
            flush_block()
        if match["end"]:
            close_element(tag)
            continue
        while is_block and (
            stack[-1].block == "p"
            or tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].block, ())
        ):
            close_element(stack[-1].block)
        if tag not in _VOID_TAGS and (
            tag == "a" or not match["attributes"].endswith("/")
        ):
            stack.append(
                _enter_element(
                    stack[-1], tag, is_block, match["attributes"], match.start()
                )
            )
            open_tags[tag] += 1
    add_text(html[position:])
    flush_block()
    return _assign_zones(blocks)


def _decode_entities(text: str) -> str:
    """Decode entities, first replacing oversized numeric ones: they are invalid and can exceed Python's digit limit."""
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text


def _enter_element(
    parent: _Context, tag: str, is_block: bool, attribute_text: str, position: int
) -> _Context:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    skip = (
        parent.unread
        or tag in _SKIPPED_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    block = parent.block if tag in _INLINE_TAGS else tag
    child = parent._replace(
        element=tag,
        block=block,
        linked=parent.linked or "href" in attributes,
        unread=bool(skip),
    )
    if not is_block or tag in ("html", "body"):
        return child
    names = [
        name
        for key in ("class", "id", "role", "itemprop")
        for name in attributes.get(key, "").split()
    ]
    words = {
        word.lower()
        for name in names
        if not _STATE_NAME.match(name)
        for word in _NAME_WORD.findall(name)
    }
    if tag == "main" or attributes.get("role") == "main":
        return child._replace(level=max(parent.level, _MAIN), furniture=None)
    if (
        tag in _BOILERPLATE_TAGS
        or (tag == "header" or "header" in words)
        and not parent.level
    ):
        return child._replace(furniture=position, may_wrap_page=False)
    if tag == "form" or words & _BOILERPLATE_WORDS:
        child = child._replace(
            furniture=position,
            may_wrap_page=parent.furniture is None or parent.may_wrap_page,
        )
    if tag == "article" or any(map(_ARTICLE_NAME.fullmatch, names)):
        return child._replace(level=_ARTICLE)
    return (
        child._replace(level=max(parent.level, _MAIN))
        if any(map(_MAIN_NAME.fullmatch, names))
        else child
    )


def _assign_zones(blocks: list[tuple[Block, _Context]]) -> list[Block]:
    """Assign each block's zone using page-level heuristics.

    A form or misleadingly named container may really be the page wrapper, if it holds the headline and more text than
    lies outside all boilerplate. If the article elements are only teasers, the main section is used as the article.
    """
    word_counts: Counter = Counter()
    for block, context in blocks:
        word_counts[context.furniture] += block.words
    body_offsets = {None}
    if not any(context.level and context.furniture is None for _, context in blocks):
        wrapper_offsets = (
            context.furniture
            for block, context in blocks
            if block.tag == "h1" and context.may_wrap_page
        )
        body_offsets |= {
            offset
            for offset in wrapper_offsets
            if word_counts[offset] > word_counts[None]
        }
    content = [
        (block, context.level)
        for block, context in blocks
        if context.level and context.furniture in body_offsets
    ]
    article_blocks = [block for block, level in content if level == _ARTICLE]
    has_full_article = any(block.tag == "h1" for block in article_blocks)
    has_full_article |= 5 * sum(block.words for block in article_blocks) > sum(
        block.words for block, _ in content
    )

    def get_zone(context: _Context) -> str:
        if context.furniture not in body_offsets:
            return "furniture"
        return (
            "article"
            if context.level >= (_ARTICLE if has_full_article else _MAIN)
            else "other"
        )

    return [block._replace(zone=get_zone(context)) for block, context in blocks]
