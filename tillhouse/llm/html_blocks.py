"""Parse an HTML page into an element tree and text blocks, and flag its boilerplate."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import filterfalse, pairwise
from typing import NamedTuple

# Matches comments, raw-text elements, declarations, and tags captured as (slash, name, attributes).
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)
        | [!?][^>]*+(?:>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that can contain the main content.
_CONTAINER_TAGS = frozenset("article center div form main section table td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    header hgroup hr li menu nav ol p pre summary tbody tfoot th thead tr ul""".split()
    )
)
# Elements that each start tag implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "br": (),
}
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg template
    video""".split()
)
# Keywords in a class, id or role that indicate boilerplate or main content, respectively.
_BOILERPLATE_WORD = re.compile(
    r"""ads?|adbox|adsbygoogle|adslot|advert\w*|alert|banner|breadcrumbs?|comments?|commentlist
    |complementary|consent|contentinfo|cookies?|dialog|disqus|foot|footer|gdpr|header|masthead|menu
    |menubar|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|related
    |replies|reply|respond|search|share|sharing|side|sidebar|signup|social|sponsor\w*|subscribe
    |toolbar|topbar|topnav|widgets?""",
    re.VERBOSE,
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes such as "has-sidebar" or "comments-open" describe state, not the element's purpose.
_STATE_CLASS = re.compile(
    r"(?:has|is|no|with|tag|category)[-_]|.*[-_](?:open|closed|enabled|disabled)$",
    re.IGNORECASE,
)
# IDs that older pages use in place of <main>.
_MAIN_ID = re.compile(r"content|main(?:[-_]?content)?", re.IGNORECASE)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
# A link-heavy block is a menu unless one of its elements has at least this many non-link characters.
_MAX_MENU_LABEL_LENGTH = 40


class TagFeatures(NamedTuple):
    """Features parsed from a start tag.

    `step` is the path segment: the tag, followed by any id and classes that contain no digits.
    """

    step: str
    boilerplate: bool
    is_header: bool
    names_content: bool
    is_main: bool


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    traits: TagFeatures
    parent: Element | None = None
    # The innermost enclosing block, or the element itself if it is a block.
    block: Element | None = None
    step: str = ""
    # CRC-32 of `path()`, computed incrementally so the cost is independent of depth.
    path_key: int = 0
    unnamed_children: int = 0
    links: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    # Maximum number of non-link characters directly inside any one element of this subtree.
    longest_prose: int = 0
    dropped: bool = False
    # Only headings are kept from an article's own header.
    headings_only: bool = False
    in_article: bool = False
    # Inside code blocks, classes such as "comment" are only syntax highlighting.
    in_code: bool = False
    has_blocks: bool = False
    has_paragraphs: bool = False
    # Containers in an <article>, or in a table among paragraphs, are fragments of a larger text.
    is_piece: bool = False

    @property
    def is_container(self) -> bool:
        """Whether this element is a candidate container for the entire main content."""
        if self.parent is None or self.tag == "article":
            return True
        if self.tag not in _CONTAINER_TAGS or self.is_piece:
            return False
        parent_block = self.parent.block
        is_paragraph = self.traits.step == "div" and not self.has_blocks
        return not (
            is_paragraph and parent_block.parent and parent_block.traits.names_content
        )

    def lineage(self) -> list[Element]:
        ancestors = [self]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        return ancestors

    def path(self) -> str:
        return "".join(element.step for element in reversed(self.lineage()))


class Run(NamedTuple):
    """Text between two tags, with entities not yet decoded. Runs in a block share a `line`."""

    element: Element
    line: int
    text: str
    linked: bool


class Page:
    """A parsed page with `elements` in document order (parents first) and non-boilerplate `runs`.

    Malformed markup is parsed much as a browser would, in time linear in the page length.
    """

    def __init__(self, markup: str):
        body = Element(
            "body",
            _parse_tag_features("body", ""),
            step="body",
            path_key=zlib.crc32(b"body"),
        )
        body.block = body
        self.elements, self.runs = [body], []
        self._read(markup)
        self._drop_boilerplate()

    def text_under(self, path_key: int) -> str:
        """Return all text under the given path, one line per block, with whitespace collapsed."""
        selected = set()
        for element in self.elements:
            if element.path_key == path_key or element.parent in selected:
                selected.add(element)
        lines: dict[int, list[str]] = {}
        for run in self.runs:
            if run.element in selected:
                lines.setdefault(run.line, []).append(_decode_entities(run.text))
        return "\n".join(
            filter(None, (" ".join("".join(line).split()) for line in lines.values()))
        )

    def _read(self, markup: str) -> None:
        current, line, open_tags = self.elements[0], 0, Counter()

        def close_tag(tag: str) -> None:
            nonlocal current
            closed_tag = None
            while closed_tag != tag:
                closed_tag, current = current.tag, current.parent
                open_tags[closed_tag] -= 1

        tokens = [None, None, None, None, *_MARKUP.split(markup)]
        for slash, name, attributes, text in zip(*(tokens[i::5] for i in range(1, 5))):
            if name and (tag := name.lower()) not in ("html", "head", "body"):
                is_block = tag in _BLOCK_TAGS
                line += is_block
                if not slash:
                    while is_block and current.block.tag in _IMPLIED_END_TAGS.get(
                        tag, ("p",)
                    ):
                        close_tag(current.block.tag)
                    if tag not in _VOID_TAGS and not attributes.endswith(
                        (" /", '"/', "'/")
                    ):
                        current = self._open(tag, attributes, current, is_block)
                        open_tags[tag] += 1
                elif open_tags[tag]:
                    close_tag(tag)
            if text:
                self.runs.append(Run(current, line, text, open_tags["a"] > 0))

    def _open(
        self, tag: str, attributes: str, parent: Element, is_block: bool
    ) -> Element:
        parent_block = parent.block
        element = Element(
            tag,
            _parse_tag_features(tag, attributes),
            parent,
            parent_block,
            links=tag == "a",
        )
        element.in_code = parent.in_code or parent.tag in ("code", "pre")
        is_embedded_table = (
            tag == "table"
            and parent_block.has_paragraphs
            and parent_block.parent is not None
        )
        element.is_piece = (
            parent.is_piece or parent.tag == "article" or is_embedded_table
        )
        if is_block:
            element.block, element.step = element, f">{element.traits.step}"
            parent_block.has_blocks = True
            parent_block.has_paragraphs |= tag == "p"
            # Layout elements with no id or class can only be distinguished by position.
            if element.traits.step in ("div", "table", "td"):
                parent_block.unnamed_children += 1
                element.step += f"[{parent_block.unnamed_children}]"
        element.path_key = zlib.crc32(element.step.encode(), parent.path_key)
        self.elements.append(element)
        return element

    def _drop_boilerplate(self) -> None:
        for run in self.runs:
            if run.linked:
                run.element.link_chars += len(run.text.strip())
            else:
                run.element.prose_chars += len(run.text.strip())
                run.element.longest_prose = run.element.prose_chars
        for element in self.elements[:0:-1]:
            element.parent.links += element.links
            element.parent.link_chars += element.link_chars
            element.parent.prose_chars += element.prose_chars
            element.parent.longest_prose = max(
                element.parent.longest_prose, element.longest_prose
            )

        wrappers = self._wrappers()
        threads = self._comment_threads()
        for element in self.elements[1:]:
            parent, features = element.parent, element.traits
            is_article_header = features.is_header and parent.in_article
            is_menu = (
                element.links >= 3 and element.link_chars > 4 * element.prose_chars
            )
            is_menu &= (
                element.block is element
                and element.longest_prose < _MAX_MENU_LABEL_LENGTH
            )
            is_code_span = element.in_code and element.tag == "span"
            is_boilerplate = (
                features.boilerplate and not is_article_header and not is_code_span
            )
            should_drop = (
                is_boilerplate or is_menu or element in threads
            ) and element not in wrappers
            element.dropped = parent.dropped or should_drop
            element.in_article = parent.in_article or features.names_content
            if element.tag not in _HEADING_TAGS:
                element.headings_only = parent.headings_only or is_article_header
        self.runs = [
            run
            for run in self.runs
            if not (run.element.dropped or run.element.headings_only)
        ]

    def _wrappers(self) -> set[Element]:
        """Return the elements exempt from boilerplate removal because they wrap the main content.

        These are the page's main element and its ancestors. If there is none, fall back to the
        <h1> or <article> and its ancestors, keeping those that hold most of the non-link text.
        """

        def get_lineage_of_largest(candidates: list[Element]) -> list[Element]:
            return max(candidates, key=lambda element: element.prose_chars).lineage()

        if candidates := [
            element for element in self.elements if element.traits.is_main
        ]:
            return set(get_lineage_of_largest(candidates))
        threshold = self.elements[0].prose_chars / 2
        for tag in ("h1", "article"):
            if candidates := [
                element for element in self.elements if element.tag == tag
            ]:
                return {
                    element
                    for element in get_lineage_of_largest(candidates)
                    if element.prose_chars > threshold
                }
        return set()

    def _comment_threads(self) -> set[Element]:
        """Return elements that start with a heading like "3 comments" and have no paragraphs."""
        first_children = {
            child for prev, child in pairwise(self.elements) if child.parent is prev
        }
        threads, elements_with_text = set(), set()
        for element, _, text, _ in self.runs:
            if element.tag in _HEADING_TAGS and _COMMENTS_HEADING.fullmatch(
                text.strip()
            ):
                thread = element.parent
                if (
                    element in first_children
                    and thread not in elements_with_text
                    and not thread.has_paragraphs
                ):
                    threads.add(thread)
            elif not text.isspace():
                elements_with_text.add(element)
        return threads


def _decode_entities(text: str) -> str:
    """Decode HTML entities, replacing huge numeric ones that could exceed Python's digit limit."""
    return (
        html.unescape(re.sub(r"&#[0-9]{100,}+;?", "\ufffd", text))
        if "&" in text
        else text
    )


@lru_cache(maxsize=1024)
def _parse_tag_features(tag: str, attributes: str) -> TagFeatures:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = sorted(filterfalse(_STATE_CLASS.match, attrs.get("class", "").split()))
    selectors = [f"#{name}" for name in attrs.get("id", "").split()] + [
        f".{name}" for name in classes
    ]
    attr_text = " ".join([*selectors, attrs.get("role", "")])
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", attr_text)}
    # Skip keyword matching for headings, whose ids and classes often derive from their text.
    flags = (
        set()
        if tag in _HEADING_TAGS
        else set(filter(_BOILERPLATE_WORD.fullmatch, words))
    )
    flags |= _BOILERPLATE_TAGS & {tag}
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN.search(attrs.get("style", "")):
        flags.add("hidden")
    step = tag + "".join(
        name.lower() for name in selectors if not any(map(str.isdigit, name))
    )
    has_content_keyword = bool(_CONTENT_WORDS & (words | {tag}))
    is_main = "main" in (tag, attrs.get("role")) or bool(
        _MAIN_ID.fullmatch(attrs.get("id", ""))
    )
    is_main &= tag in _CONTAINER_TAGS and "hidden" not in flags
    return TagFeatures(
        step, bool(flags), flags == {"header"}, has_content_keyword, is_main
    )
