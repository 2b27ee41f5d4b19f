"""Extract the visible text lines of an HTML page and classify each by its surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Line labels: boilerplate, no signal from the markup, or article prose.
FURNITURE, UNMARKED, PROSE = 0, 1, 2
# Minimum length for a line to count as a paragraph. Menu entries are shorter than this.
PARAGRAPH_CHARS = 120
# Boilerplate levels, from weakest to strongest. Some sites wrap the whole page in a form or name the layout after the
# sidebar, so an article nested in those is still content. An article nested in comments, adverts or teasers is not.
_CONTENT, _FORM, _LAYOUT, _ASIDE, _HIDDEN = range(5)

# HTML elements by category.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
# Maps an opening tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Keywords in a class, id or role that indicate side content, page layout, or only a generic position or container.
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts comment comments complementary promo related sponsor sponsored teaser "
    "teasers".split()
)
LAYOUT_WORDS = set(
    "banner breadcrumb breadcrumbs consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup share sidebar social subscribe".split()
)
NEUTRAL_WORDS = set(
    "area articles bar block body bottom box button buttons card container form global icons inner item items left "
    "links list main mobile outer page panel post posts primary reader right secondary section site slot stories text "
    "top unit user widget wrap wrapper".split()
)
# Names that identify the article on an exact match.
ARTICLE_NAMES = set(
    "article article-body article-content articlebody entry-content post-body post-content".split()
)
# Modifiers showing that a name describes what an element contains rather than what it is, as in "has-sidebar".
MODIFIER_WORDS = {"category", "has", "no", "tag", "with"}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>[^<]++|<)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class _Scope(NamedTuple):
    """Parser state for an open element. ``focus`` is 2 in an article, 1 in the page's main section and 0 elsewhere.

    ``suspect`` is set under a name containing a boilerplate keyword, and ``wrapped`` in an article inside boilerplate.
    """

    tag: str = ""
    furniture: int = _CONTENT
    focus: int = 0
    prose: bool = False
    link: bool = False
    suspect: bool = False
    wrapped: bool = False


def _classify_names(names: str, focus: int) -> tuple[int, bool]:
    """Return the boilerplate level of an element's names, and whether any contains a boilerplate keyword.

    A full match such as "top-ad" raises the level. A partial match such as "social-history" only sets the flag.
    """
    keywords = ASIDE_WORDS | LAYOUT_WORDS | (set() if focus else {"header"})
    word_sets = (set(re.findall("[a-z]+", name)) for name in names.split())
    matches = [
        words
        for words in word_sets
        if words & keywords and MODIFIER_WORDS.isdisjoint(words)
    ]
    levels = (
        _ASIDE if words & ASIDE_WORDS else _LAYOUT
        for words in matches
        if words <= keywords | NEUTRAL_WORDS
    )
    return max(levels, default=_CONTENT), bool(matches)


def _enter_scope(parent: _Scope, tag: str, attribute_text: str) -> _Scope:
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text.lower())
    }
    names = (
        " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        if attributes
        else ""
    )
    roles = {tag, *names.split()}
    is_article = bool(roles & ARTICLE_NAMES)
    is_main = "main" in (tag, attributes.get("role"))
    focus = max(parent.focus, 2 if is_article else int("main" in roles))
    is_named = names.strip() and tag not in ("html", "body", "main")
    level, has_keyword = (
        _classify_names(names, focus) if is_named else (_CONTENT, False)
    )
    if (
        tag == "template"
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    ):
        level = _HIDDEN
    elif tag in BOILERPLATE_TAGS or tag == "header" and not focus:
        level = max(level, _FORM if tag == "form" else _ASIDE)
    overrides_parent = (
        _CONTENT
        < parent.furniture
        <= (_ASIDE if is_main else _LAYOUT if is_article else _CONTENT)
    )
    return _Scope(
        tag,
        level if overrides_parent else max(level, parent.furniture),
        focus,
        prose=tag in PROSE_TAGS or parent.prose and focus == parent.focus,
        link=parent.link or tag == "a" and "href" in attributes,
        suspect=(parent.suspect or has_keyword) and not is_article,
        wrapped=(parent.wrapped or overrides_parent) and not is_main,
    )


def _iter_blocks(html: str) -> Iterator[list[tuple[str, _Scope]]]:
    """Yield the text runs between consecutive block boundaries. Unclosed and unmatched tags are tolerated."""
    stack, open_tags, runs = [_Scope()], Counter(), []

    def close_tag(tag: str) -> None:
        target_count = open_tags[tag] - 1
        while open_tags[tag] > target_count >= 0:
            open_tags[stack.pop().tag] -= 1

    for token in _TOKEN.finditer(html):
        if token["text"]:
            runs.append(
                (unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", token["text"])), stack[-1])
            )
        elif tag := (token["tag"] or "").lower():
            if tag not in INLINE_TAGS and runs:
                yield runs
                runs = []
            if token["end"]:
                close_tag(tag)
            elif tag not in VOID_TAGS and not (
                tag == "svg" and token["attributes"].endswith("/")
            ):
                if tag not in INLINE_TAGS and tag not in ("button", "select", "svg"):
                    close_tag("p")
                if stack[-1].tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                    close_tag(stack[-1].tag)
                stack.append(_enter_scope(stack[-1], tag, token["attributes"]))
                open_tags[tag] += 1
    yield runs


def extract_text_lines(html: str) -> list[tuple[str, int]]:
    """Return each block's unescaped, whitespace-collapsed text and its label: FURNITURE, UNMARKED or PROSE.

    If the page marks an article or main section, everything else is boilerplate (FURNITURE), unless a paragraph
    outside it is longer than the whole section. Link-only lines outside an article are also boilerplate. A form counts
    as content only if it contains a paragraph and the page has no other content.
    """
    blocks = list(_iter_blocks(html))
    lines = _classify_blocks(blocks, _CONTENT)
    if any(label != FURNITURE for _, label in lines):
        return lines
    lines_with_forms = _classify_blocks(blocks, _FORM)
    has_paragraph = any(
        len(text) >= PARAGRAPH_CHARS
        for text, label in lines_with_forms
        if label != FURNITURE
    )
    return lines_with_forms if has_paragraph else lines


def _classify_blocks(
    blocks: list[list[tuple[str, _Scope]]], max_level: int
) -> list[tuple[str, int]]:
    lines: list[tuple[str, _Scope | None]] = []
    for runs in blocks:
        content = [
            scope
            for text, scope in runs
            if scope.furniture <= max_level and text.strip()
        ]
        words = "".join(
            text for text, scope in runs if not content or scope.furniture <= max_level
        ).split()
        is_content = content and (
            content[0].focus == 2 or not all(scope.link for scope in content)
        )
        if words:
            lines.append((" ".join(words), content[0] if is_content else None))

    def count_chars(focus: int, *wrapped: bool) -> int:
        return sum(
            len(text)
            for text, scope in lines
            if scope and scope.focus == focus and scope.wrapped in wrapped
        )

    if count_chars(2, True) <= count_chars(2, False):
        lines = [
            (text, None if scope and scope.wrapped else scope) for text, scope in lines
        ]
    focus = max((scope.focus for _, scope in lines if scope), default=0)
    longest_outside = max(
        (len(text) for text, scope in lines if scope and scope.focus < focus), default=0
    )
    if longest_outside >= max(PARAGRAPH_CHARS, count_chars(focus, False, True)):
        focus = 0

    def get_label(scope: _Scope | None) -> int:
        if scope is None or scope.focus < focus:
            return FURNITURE
        return (
            PROSE
            if scope.focus == 2 and scope.prose and not scope.suspect
            else UNMARKED
        )

    return [(text, get_label(scope)) for text, scope in lines]
