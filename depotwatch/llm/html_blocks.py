"""Parse possibly malformed HTML into text blocks and their tag paths in a single pass."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""
      <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[!?][^>]*+>?
    | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# No code point is this large, and the longest values exceed Python's integer parsing limit.
_OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML element categories: raw text, void and inline.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "script style textarea title".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset("""
    a abbr acronym audio b bdi bdo big button canvas cite code data del dfn em font i iframe ins kbd label mark math
    nobr noscript object picture q rp rt ruby s samp select small span strike strong sub sup svg time tt u var video
    """.split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PAGE_TAGS = ("", "html", "body")
# Open elements that a start tag implicitly closes, innermost first. Every block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr"), "body": ("head",)}

# Tags that never contain an article, and keywords that mark boilerplate in class names, ids and roles. English
# keywords come first, followed by one line each of German, French and Spanish.
_BOILERPLATE_TAGS = frozenset("""
    aside audio button canvas datalist dialog footer iframe label menu nav noembed noframes noscript object select svg
    template video
    """.split())
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert announcement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer form gdpr masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply share
    side sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget
    anzeige kommentar kommentare seitenleiste werbung
    commentaire commentaires publicite
    comentario comentarios publicidad
    """.split())
# A boilerplate keyword with a container suffix, such as "commentlist".
_BOILERPLATE_COMPOUND = re.compile(
    f"(?:{'|'.join(sorted(_BOILERPLATE_WORDS))})"
    "(?:area|banner|bar|block|box|buttons|container|form|links|list|notice|slot|unit|wrap|wrapper)|adsby.+"
)
# English, German, French and Spanish headings that identify a boilerplate section even when its labels do not.
_BOILERPLATE_TITLE = re.compile(
    r"""
    [\W\d]*+
    (?: (?:readers?'?\ |user\ )?comments? | (?<=\d\ )(?:repl(?:y|ies)|responses?) | leave\ a\ (?:comment|reply)
      | related\ (?:articles|posts|stories) | share\ this | advertisement | newsletter
      | (?:leser)?kommentare? | anzeige | werbung | commentaires? | publicité | comentarios? | publicidad
    )
    [\W\d]*+
    """,
    re.IGNORECASE | re.VERBOSE,
)
# An element labelled with one of these words, such as "content-sidebar", may be a layout wrapper around the article
# if its own text reaches the character threshold.
_LAYOUT_WORDS = frozenset("content layout main page".split())
_LAYOUT_CHAR_THRESHOLD = 400
# Tags and labels of elements whose header belongs to the article rather than the page.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# An <article> nested in one that already has this many paragraphs is treated as a comment or teaser.
_MIN_DIRECT_PARAGRAPHS = 2
# Unlabelled containers are distinguished by position. Top-level containers always are, even if labelled.
_CONTAINERS = frozenset("article div td".split())
_TOP_CONTAINERS = _CONTAINERS | {"section"}
# Modifier classes describe a page's layout, state or topics rather than the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    "(?:has|with|no|tag|category)-.*|(?:ads?|comments|sidebar)-(?:open|closed|free|enabled)"
)


class Path(NamedTuple):
    """The last segment of a tag path: the parent path's index, a block's tag, and its labels or position."""

    parent: int
    tag: str
    label: tuple[str, ...] | int


class Block(NamedTuple):
    """A text block. ``holder`` is the index of its element's parent, such as a paragraph's container."""

    path: int
    holder: int
    text: str
    link_chars: int


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    path: int
    depth: int
    # Depth of the nearest block element: this element or an ancestor.
    block_depth: int
    parent: "_Element | None" = None
    number: int = 0
    blocks_before: int = 0
    # The tokenized id, if that is the element's only attribute.
    anchor: tuple[str, ...] = ()
    in_link: bool = False
    in_article: bool = False
    hidden: bool = False
    named_as_furniture: bool = False
    may_be_frame: bool = False
    is_outer_header: bool = False
    has_landmark: bool = False
    has_paragraphs: bool = False
    chars: int = 0
    # Running paragraph count of an <article>, excluding nested articles.
    own_paragraphs: int = 0


def split_page(html: str) -> tuple[list[Path], list[Block]]:
    """Return the page's tag paths (parents first) and its non-boilerplate blocks in document order."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        if markup[2]:
            tag = markup[2].lower()
            is_self_closing = markup[3].endswith(('"/', "'/", " /")) or markup[3] == "/"
            if markup[1]:
                parser.close(tag)
            elif tag in _VOID_TAGS or is_self_closing:
                parser.add_break(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            else:
                parser.open(tag, markup[3])
    parser.add_text(html[pos:])
    return parser.finish()


class _BlockParser:
    def __init__(self) -> None:
        self._paths = {Path(0, "html", ()): 0}
        self._stack = [_Element("", path=0, depth=0, block_depth=0)]
        self._elements = list(self._stack)
        self._open: dict[str, list[_Element]] = defaultdict(list)
        self._blocks: list[tuple[_Element, Block]] = []
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].hidden:
            self._pieces.append(unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text)))
            if self._stack[-1].in_link:
                self._link_chars += len(" ".join(self._pieces[-1].split()))

    def add_break(self, tag: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag in ("hr", "p", "div"):
            self._end_block()

    def open(self, tag: str, raw_attributes: str) -> None:
        is_block = self._is_block(tag)
        if tag == "a":
            self.close(tag)
        elif is_block:
            self._end_block()
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._block().tag == implied_tag:
                    self.close(implied_tag)
        parent = self._stack[-1]
        depth = len(self._stack)
        element_index = len(self._elements)
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attributes)
        }
        if (tag if is_block else self._block().tag) in HEADINGS:
            # Ignore a heading's id, which repeats its text, and its fragment link, which points to itself.
            attributes.pop("id", None)
            if attributes.get("href", "").startswith("#"):
                del attributes["href"]
        effective_tag = (
            attributes["role"] if attributes.get("role") in ("article", "main") else tag
        )
        element = _Element(
            tag,
            parent.path,
            depth,
            parent.block_depth,
            parent,
            element_index,
            len(self._blocks),
        )
        labels = _extract_labels(attributes)
        if is_block:
            by_position = (
                tag in _TOP_CONTAINERS
                if parent.tag in _PAGE_TAGS
                else tag in _CONTAINERS and not labels
            )
            path = Path(
                parent.path, effective_tag, element_index if by_position else labels
            )
            element.path, element.block_depth = (
                self._paths.setdefault(path, len(self._paths)),
                depth,
            )
        self._classify(element, effective_tag, _tokenize_labels(*labels), attributes)
        self._stack.append(element)
        self._elements.append(element)
        self._open[tag].append(element)

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. Ignore unmatched end tags and those of
        inline elements that wrap a visible block."""
        if not self._open[tag]:
            return
        element = self._open[tag][-1]
        if element.depth <= self._stack[-1].block_depth:
            if tag in _INLINE_TAGS and not (element.hidden or element.in_link):
                return
            self._end_block()
        while len(self._stack) > element.depth:
            self._open[self._stack.pop().tag].pop()

    def finish(self) -> tuple[list[Path], list[Block]]:
        self._end_block()
        root, *elements = self._elements
        for element in reversed(elements):
            if not element.hidden and (
                element.has_landmark or not element.named_as_furniture
            ):
                element.parent.chars += element.chars
                element.parent.has_landmark |= (
                    element.has_landmark and not element.is_outer_header
                )
        n_headlines = sum(element.tag == "h1" for element in elements)
        for element in elements:
            is_boilerplate = element.named_as_furniture and not _belongs_to_article(
                element, root.chars, n_headlines
            )
            element.hidden |= element.parent.hidden or is_boilerplate
        visible = [
            (element, block) for element, block in self._blocks if not element.hidden
        ]
        container_indexes = {block.holder for _, block in visible}
        blocks = [
            (
                self._wrapped(element, block)
                if element.number in container_indexes
                else block
            )
            for element, block in visible
        ]
        return list(self._paths), blocks

    def _wrapped(self, element: _Element, block: Block) -> Block:
        """Give text directly inside a container a ``#text`` path at the same level as its sibling blocks."""
        if element.tag not in _CONTAINERS:
            return block
        path_id = self._paths.setdefault(
            Path(element.path, "#text", ()), len(self._paths)
        )
        return block._replace(path=path_id, holder=element.number)

    def _block(self) -> _Element:
        return self._stack[self._stack[-1].block_depth]

    def _is_block(self, tag: str) -> bool:
        """Return whether ``tag`` starts a block. Tags in <svg>, <math> or <select>, and custom tags in <p>, do not."""
        if (
            tag in _INLINE_TAGS
            or self._open["svg"]
            or self._open["math"]
            or self._open["select"]
        ):
            return False
        return "-" not in tag or self._block().tag != "p"

    def _classify(
        self,
        element: _Element,
        effective_tag: str,
        label_words: tuple[str, ...],
        attributes: dict[str, str],
    ) -> None:
        """Set an element's flags from its markup. ``effective_tag`` is its tag, or the tag implied by its role."""
        parent = element.parent
        is_inline = element.block_depth < element.depth
        words = (
            ()
            if effective_tag in (*_PAGE_TAGS, "main")
            else (effective_tag, *label_words)
        )
        element.anchor = label_words if attributes.keys() == {"id"} else ()
        element.in_link = parent.in_link or (
            effective_tag == "a" and "href" in attributes
        )
        element.in_article = (
            parent.in_article
            or effective_tag == "main"
            or not _ARTICLE_WORDS.isdisjoint(words)
        )
        element.has_landmark = effective_tag in ("h1", "main")
        element.is_outer_header = (
            "header" in words[:1] + words[-1:] and not element.in_article
        )
        element.named_as_furniture = (
            element.is_outer_header
            or any(map(_is_boilerplate_word, words))
            or (
                not is_inline
                and _BOILERPLATE_TITLE.fullmatch(attributes.get("aria-label", ""))
                is not None
            )
            or (
                effective_tag == "article"
                and any(
                    ancestor.own_paragraphs >= _MIN_DIRECT_PARAGRAPHS
                    for ancestor in self._open[effective_tag][-1:]
                )
            )
        )
        element.may_be_frame = not _LAYOUT_WORDS.isdisjoint(label_words) or (
            effective_tag == "form" and "class" not in attributes
        )
        element.hidden = (
            parent.hidden
            or effective_tag in _BOILERPLATE_TAGS
            or _is_invisible(attributes)
            or (element.named_as_furniture and is_inline and not self._open["pre"])
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._block()
            container = element.parent or element
            element.chars += len(text) - self._link_chars
            container.has_paragraphs |= element.tag == "p"
            if (
                element.tag == "p"
                and self._open["article"]
                and not container.named_as_furniture
            ):
                self._open["article"][-1].own_paragraphs += 1
            if (
                element.tag in HEADINGS
                and element.tag != "h1"
                and container.blocks_before == len(self._blocks)
            ):
                _classify_by_heading(container, text)
            self._blocks.append(
                (element, Block(element.path, container.number, text, self._link_chars))
            )
        self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _is_boilerplate_word(word: str) -> bool:
    return (
        word in _BOILERPLATE_WORDS or _BOILERPLATE_COMPOUND.fullmatch(word) is not None
    )


def _classify_by_heading(section: _Element, heading: str) -> None:
    """Flag a section as boilerplate based on its opening heading.

    Clear the flag instead if the heading shows that an id such as "side-effects" is only an anchor.
    """
    if section.tag not in ("div", "section"):
        return
    if _BOILERPLATE_TITLE.fullmatch(heading):
        section.named_as_furniture = True
    elif (
        section.in_article
        and section.anchor == _tokenize_labels(heading)
        and not _BOILERPLATE_WORDS.issuperset(section.anchor)
    ):
        section.named_as_furniture = False


def _belongs_to_article(element: _Element, page_chars: int, n_headlines: int) -> bool:
    """Return whether an element flagged as boilerplate is actually part of the article.

    A header qualifies if it contains the only headline and has sibling paragraphs. Any other element qualifies if it
    contains the headline and most of the page's text, or if it may be a layout wrapper and the page has no text
    outside boilerplate.
    """
    if element.is_outer_header:
        has_sibling_paragraphs = (
            element.parent.has_paragraphs and element.parent.tag not in _PAGE_TAGS
        )
        return element.has_landmark and n_headlines == 1 and has_sibling_paragraphs
    if element.has_landmark:
        return 2 * element.chars > page_chars
    return (
        element.may_be_frame
        and page_chars <= 0
        and element.chars >= _LAYOUT_CHAR_THRESHOLD
    )


def _extract_labels(attributes: dict[str, str]) -> tuple[str, ...]:
    """Return an element's classes, id, role and microdata property, excluding modifiers."""
    labels = (
        label
        for name in ("class", "id", "role", "itemprop")
        for label in attributes.get(name, "").split()
    )
    return tuple(
        label for label in labels if not _MODIFIER_CLASS_PATTERN.fullmatch(label)
    )


def _tokenize_labels(*labels: str) -> tuple[str, ...]:
    return tuple(word.lower() for label in labels for word in _NAME_WORD.findall(label))


def _is_invisible(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
