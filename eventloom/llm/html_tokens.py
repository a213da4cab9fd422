"""Tokenize possibly malformed HTML into container elements and text blocks, in document order.

A token's ``key`` hashes its content and its path in the tree, so the same part of a template has the
same key on every page. Sibling elements with the same label are distinguished by position (k-th of n).
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

# Tags grouped by their role in text extraction. All other tags are treated as inline.
_LAYOUT_TAGS = frozenset("html body main article section div center td".split())
_GROUPING_TAGS = frozenset(
    "ul ol dl table thead tbody tfoot tr th blockquote figure details fieldset hgroup".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre address caption figcaption summary legend".split()
)
_IGNORED_TAGS = frozenset(
    "button select svg iframe noscript template object canvas audio video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = _LAYOUT_TAGS | _GROUPING_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS
# Elements whose ids and classes describe the whole page or its topics.
_PAGE_LEVEL_TAGS = ("html", "body", "main", "article")
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in an id, class or role that commonly indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])"
    r"(nav|navbar|navigation|menu|breadcrumb|header|masthead|footer|contentinfo|sidebar|complementary|widget"
    r"|notice|cookie|consent|banner|popup|newsletter|ad|advert|advertisement|promo|sponsor|sponsored"
    r"|share|social|related|comment)s?(?![a-z])"
)
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|title|textarea)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|[!?][^>]*>?"
    r"""|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Matches the next form tag, or an earlier sign that the form wraps the whole page: a landmark or ASP.NET view state.
_FORM_CONTENT_PATTERN = re.compile(
    r"</?form[\s>]|(?P<page><(?:article|main|nav)[\s>]|__viewstate)",
    re.IGNORECASE | re.ASCII,
)
_DIGITS_PATTERN = re.compile(r"\d+")
# A numeric character reference too long to be a code point, which may also exceed Python's integer parsing limit.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass
class Token:
    """A container element, or a text block if ``text`` is set. The first token is the page root."""

    parent: int
    label: str
    text: str | None = None
    is_furniture: bool = False
    may_hold_article: bool = False
    # Whether this element's label is unique among its siblings.
    is_unlike_siblings: bool = False
    # Character counts of link text and of prose (text that is neither a link nor boilerplate).
    linked: int = 0
    prose: int = 0
    key: int = 0

    @property
    def is_menu(self) -> bool:
        """Whether this is a list or div with high link density."""
        return (
            self.text is None
            and self.linked > 4 * self.prose
            and self.label.startswith(("ul#", "ol#", "div#"))
        )


class _OpenElement(NamedTuple):
    """An element that has not been closed yet, with the parsing context for its text."""

    tag: str = ""
    block: str = ""
    container: int = 0
    in_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    is_unread: bool = False


def tokenize_page(html: str) -> list[Token]:
    """Tokenize a full page in linear time, skipping scripts, styles, comments and controls."""
    tokenizer, position = _PageTokenizer(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            tokenizer.read(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            tokenizer.end(markup["tag"].lower())
        elif markup["tag"] and not _is_page_wrapper_form(markup):
            tokenizer.start(markup["tag"].lower(), markup["attributes"])
    tokenizer.read(html[position:])
    tokenizer.end_block()
    return _with_keys_and_totals(tokenizer.tokens)


def _is_page_wrapper_form(start_tag: re.Match) -> bool:
    """Return whether a start tag opens a form that wraps the whole page, including its article."""
    match = start_tag["tag"].lower() == "form" and _FORM_CONTENT_PATTERN.search(
        start_tag.string, start_tag.end()
    )
    return bool(match and match["page"])


class _PageTokenizer:
    def __init__(self):
        self.tokens = [Token(-1, "", may_hold_article=True)]
        self._open = [_OpenElement()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def read(self, text: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(
                unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("&#0;", text))
                if "&" in text
                else text
            )
            self._linked += len(self._pieces[-1]) * self._open[-1].in_link

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in _BLOCK_TAGS:
            while self._open[-1].block in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.end(self._open[-1].block)
        elif tag in _VOID_TAGS or raw_attributes.endswith("/"):
            return
        self._open.append(self._opened(tag, raw_attributes, self._open[-1]))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        # An inline end tag must not close a block, e.g. the </b> in <b><p></b>.
        can_close_blocks = tag in _BLOCK_TAGS or tag in _IGNORED_TAGS
        while self._open_tags[tag] and (
            can_close_blocks or self._open[-1].tag not in _BLOCK_TAGS
        ):
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def end_block(self) -> None:
        if self._pieces:
            element = self._open[-1]
            if text := " ".join("".join(self._pieces).split()):
                prose_chars = (
                    0 if element.in_furniture else max(len(text) - self._linked, 0)
                )
                char_counts = {
                    "linked": min(self._linked, len(text)),
                    "prose": prose_chars,
                }
                self.tokens.append(
                    Token(
                        element.container,
                        element.block,
                        text,
                        element.in_furniture,
                        **char_counts,
                    )
                )
            self._pieces, self._linked = [], 0

    def _opened(
        self, tag: str, raw_attributes: str, parent: _OpenElement
    ) -> _OpenElement:
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
        }
        is_boilerplate = _is_boilerplate(tag, attributes, parent.in_article)
        if tag not in _BLOCK_TAGS:
            is_link = tag == "a" and "href" in attributes
            is_ignored = is_boilerplate or tag in _IGNORED_TAGS
            return parent._replace(
                tag=tag,
                in_link=parent.in_link or is_link,
                is_unread=parent.is_unread or is_ignored,
            )
        in_boilerplate = is_boilerplate or (parent.in_furniture and tag != "main")
        container = parent.container
        if tag in _CONTAINER_TAGS:
            selector = (
                ""
                if tag in _PAGE_LEVEL_TAGS
                else f"#{attributes.get('id', '')}.{attributes.get('class', '').partition(' ')[0]}"
            )
            may_hold_article = tag in _LAYOUT_TAGS and not parent.in_article
            self.tokens.append(
                Token(
                    container,
                    tag + _DIGITS_PATTERN.sub("", selector),
                    None,
                    in_boilerplate,
                    may_hold_article,
                )
            )
            container = len(self.tokens) - 1
        in_article = parent.in_article or tag == "article"
        return _OpenElement(
            tag,
            tag,
            container,
            in_boilerplate,
            in_article,
            parent.in_link,
            parent.is_unread,
        )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether an element is marked up as boilerplate. An article's own header is exempt, as it holds the title."""
    if not attributes or tag in _BOILERPLATE_TAGS:
        return tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article)
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    keywords = set(
        _BOILERPLATE_NAME_PATTERN.findall(
            " ".join(attributes.get(name, "") for name in ("id", "class", "role"))
        )
    )
    if tag in _PAGE_LEVEL_TAGS:
        return tag == "article" and "comment" in keywords
    return bool(keywords - {"header"} if in_article else keywords)


def _with_keys_and_totals(tokens: list[Token]) -> list[Token]:
    sibling_counts = Counter(
        (token.parent, token.label) for token in tokens if token.text is None
    )
    seen_counts = Counter()
    for token in tokens[1:]:
        identity = token.text
        if identity is None:
            sibling_key = token.parent, token.label
            seen_counts[sibling_key] += 1
            identity = f"\n{seen_counts[sibling_key]}/{sibling_counts[sibling_key]}"
            token.is_unlike_siblings = sibling_counts[sibling_key] == 1
        token.key = (
            xxhash.xxh64_intdigest(
                f"{token.label}\n{identity}".encode(), tokens[token.parent].key
            )
            >> 1
        )
    for token in tokens[:0:-1]:
        tokens[token.parent].linked += token.linked
        tokens[token.parent].prose += token.prose
    return tokens
