"""Parse an HTML page into text blocks, each associated with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that form a single paragraph, and those that only group paragraphs, such as lists and tables.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary th".split()
)
GROUPING_TAGS = frozenset(
    "blockquote details dl figure header hgroup ol table tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form main menu nav section td".split()
)
# Elements without readable text are skipped. The content of raw text elements is not parsed as markup.
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "script",
    "style",
    "textarea",
    "title",
)
SKIPPED_TAGS = frozenset(
    [
        *RAW_TEXT_TAGS,
        *"audio button canvas noscript object select svg template video".split(),
    ]
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | CONTAINER_TAGS

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate is identified by tag, by ARIA role, or by keywords in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disclaimer footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split()
)
# A form is also boilerplate unless it contains one of these: some sites wrap the whole page in a form.
PAGE_LANDMARKS = frozenset("article main nav".split())
# Class names that start with these words describe a layout or a topic, as in "has-sidebar".
QUALIFIERS = frozenset("category has no tag with without".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# No valid code point is this long, and Python raises an error when converting thousands of digits.
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class TagPath:
    """A group of elements with the same path of tags and classes, with statistics on their direct text."""

    parent: "TagPath | None"
    tag: str
    is_furniture: bool = False
    in_article: bool = False
    form: "TagPath | None" = None
    wraps_page: bool = False
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0


@dataclass
class ParsedPage:
    """A page's tag ``paths`` (parents first) and its text ``blocks`` in document order."""

    paths: list[TagPath] = field(default_factory=lambda: [TagPath(None, "body")])
    blocks: list[tuple[TagPath, str]] = field(default_factory=list)


class PageParser(HTMLParser):
    """Builds a :class:`ParsedPage`, handling unclosed tags and unmatched end tags as a browser would."""

    CDATA_CONTENT_ELEMENTS = RAW_TEXT_TAGS

    def __init__(self, punctuation: str):
        super().__init__(convert_charrefs=True)
        self._punctuation = punctuation
        self._page = ParsedPage()
        self._known_paths: dict[tuple, TagPath] = {}
        self._open: list[tuple[str, TagPath, bool]] = [("", self._page.paths[0], False)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def read(self, html: str) -> ParsedPage:
        """Parse a whole page, discarding any truncated tag or comment at the end of the input."""
        self.feed(OVERLONG_REFERENCE.sub("\ufffd", html))
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()
        return self._page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._start_block(tag, dict(attrs))
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._start_inline(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        _, _, is_hidden = self._open[-1]
        if not is_hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, since the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _start_block(self, tag: str, attributes: dict) -> None:
        self._end_block()
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while self._open[-1][0] == "p" or self._open[-1][0] in tags_to_close:
            self._pop()
        _, parent, _ = self._open[-1]
        tokens = _tokenize_class_and_id(attributes)
        is_page_header = (
            tag == "header" or "header" in tokens
        ) and not parent.in_article
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or is_page_header
            or _has_boilerplate_marker(attributes, tokens)
        )
        path_key = (parent, tag, tokens, is_boilerplate)
        if path_key not in self._known_paths:
            is_main = tag == "main" or attributes.get("role") == "main"
            # Main content is never boilerplate: some sites wrap everything in a layout named after its menu.
            is_boilerplate = (is_boilerplate or parent.is_furniture) and not is_main
            in_article = parent.in_article or is_main or tag == "article"
            path = self._known_paths[path_key] = TagPath(
                parent, tag, is_boilerplate, in_article
            )
            path.form = path if tag == "form" else parent.form
            if path.form and (is_main or tag in PAGE_LANDMARKS):
                path.form.wraps_page = True
            self._page.paths.append(path)
        self._push(tag, self._known_paths[path_key], _is_invisible(attributes))

    def _start_inline(self, tag: str, attributes: dict) -> None:
        if tag == "a":
            self._in_link = "href" in attributes
        is_hidden = (
            tag in SKIPPED_TAGS
            or _is_invisible(attributes)
            or _has_boilerplate_marker(attributes, _tokenize_class_and_id(attributes))
        )
        # Track a visible inline element only if its end tag could be mistaken for a hidden element's.
        if is_hidden or self._open_counts[tag]:
            self._push(tag, self._open[-1][1], is_hidden)

    def _push(self, tag: str, path: TagPath, is_hidden: bool) -> None:
        self._open.append((tag, path, is_hidden or self._open[-1][2]))
        self._open_counts[tag] += 1

    def _pop(self) -> str:
        tag, _, _ = self._open.pop()
        self._open_counts[tag] -= 1
        if tag in PARAGRAPH_TAGS:
            self._in_link = False
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            _, path, _ = self._open[-1]
            path.blocks += 1
            path.chars += len(text)
            path.link_chars += min(self._link_chars, len(text))
            path.punctuation += sum(map(text.count, self._punctuation))
            self._page.blocks.append((path, text))
        self._pieces, self._link_chars = [], 0


def _tokenize_class_and_id(attributes: dict) -> frozenset[str]:
    """Split an element's classes and id into lowercase tokens, ignoring digits."""
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    token_lists = (
        [token.lower() for token in NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return frozenset(
        token
        for tokens in token_lists
        if QUALIFIERS.isdisjoint(tokens[:1])
        for token in tokens
    )


def _has_boilerplate_marker(attributes: dict, tokens: frozenset[str]) -> bool:
    return attributes.get(
        "role"
    ) in BOILERPLATE_ROLES or not BOILERPLATE_WORDS.isdisjoint(tokens)


def _is_invisible(attributes: dict) -> bool:
    style = attributes.get("style")
    is_css_visible = not style or not INVISIBLE_STYLE.search(style)
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or not is_css_visible
    )
