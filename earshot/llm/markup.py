"""Parse an HTML page into block elements and text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

ROOT_ROLE = 0

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that end a text block. Custom elements, whose names contain a hyphen, do so too.
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote br caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search "
    "section select summary table tbody td tfoot th thead tr ul".split()
)
# Inline void elements and the optional document-level tags.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# These never occur inside an inline element, so any inline element still open is treated as unclosed.
_NEVER_INLINE_TAGS = frozenset({"article", "h1", "main"})
_LINE_BREAK_TAGS = frozenset({"br", "hr"})
# Maps a start tag to the open elements it implicitly closes. Any block element closes a `p`.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object search select svg "
    "video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookiebar cookies dialog disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar sidenav social sponsor sponsored subnav subscribe toolbar "
    "topnav widget".split()
)
# Tags on which a boilerplate keyword only indicates styling.
_STYLED_TAGS = frozenset("b code em i mark strong th thead".split())
# Names that describe content even if they contain a boilerplate keyword.
_CONTENT_NAME_PATTERN = re.compile(
    r"\b(?:(?:category|has|no|tag|with)[-_]\S+|(?:article|entry|post|story)[-_]+header"
    r"|comments[-_](?:closed|open))"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s>])
             (?:[^>]*["'\s]/>|.*?(?:</\1\s*>|\Z))
           | [!?][^>]*>?
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^"'\s])/\Z""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|hidden|id|role|style", re.IGNORECASE)
# Overlong numeric references can exceed Python's int conversion limit and are not valid code points.
_OVERLONG_ENTITY_PATTERN = re.compile("&#[0-9]{100,}")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A block element.

    `role` is the hash of its DOM path, which is stable across pages with the same layout.
    `is_furniture` flags it as boilerplate.
    """

    tag: str
    name: str = ""
    is_furniture: bool = False
    parent: "Element | None" = None
    role: int = ROOT_ROLE


class Block(NamedTuple):
    element: Element
    text: str
    link_chars: int

    @property
    def token(self) -> int:
        """Hash of the text and its role, so the same text in different roles gives distinct tokens."""
        return _hash(" " + self.text, self.element.role)


def parse_html(html: str) -> list[Element | Block]:
    """Return the root, followed by the page's elements and non-empty blocks in document order."""
    nodes: list[Element | Block] = [current := Element("")]
    open_tags: Counter[str] = Counter()
    text_buffer: list[str] = []
    link_chars, in_link, position = 0, False, 0
    # Skip inline boilerplate until its end tag or, if it is unclosed, the end of its parent element.
    skip_tag, skip_depth, skip_parent = "", 0, current

    def close_element() -> str:
        nonlocal current, skip_depth
        if current is skip_parent:
            skip_depth = 0
        tag, current = current.tag, current.parent
        open_tags[tag] -= 1
        return tag

    # A sentinel <br> flushes the last block. Unterminated markup that consumes it has the same effect.
    html = _OVERLONG_ENTITY_PATTERN.sub("&#65533", html) + "<br>"
    for match in _MARKUP_PATTERN.finditer(html):
        if position < match.start() and not skip_depth:
            text_buffer.append(unescape(html[position : match.start()]))
            link_chars += in_link * len(text_buffer[-1].strip())
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups("")
        tag = tag.lower() if position < len(html) else "br"
        if not tag or tag in _IGNORED_TAGS:
            continue
        if tag not in _BLOCK_TAGS and "-" not in tag:
            if _SELF_CLOSING_PATTERN.search(attributes):
                continue
            if tag == "a":
                in_link = "href" in attributes.lower()
            if skip_depth:
                skip_depth += (tag == skip_tag) * (-1 if is_end_tag else 1)
            elif not (is_end_tag or open_tags["pre"] and tag == "span"):
                if _build_element(tag, attributes, current).is_furniture:
                    skip_tag, skip_depth, skip_parent = tag, 1, current
            continue
        if text := " ".join("".join(text_buffer).split()):
            nodes.append(Block(current, text, min(link_chars, len(text))))
        text_buffer, link_chars = [], 0
        if tag in _NEVER_INLINE_TAGS:
            skip_depth = 0
        if tag in _LINE_BREAK_TAGS:
            continue
        if is_end_tag:
            in_link = False
            while open_tags[tag] and close_element() != tag:
                pass
        else:
            while current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                close_element()
            nodes.append(current := _build_element(tag, attributes, current))
            open_tags[tag] += 1
    _assign_roles([node for node in nodes if isinstance(node, Element)])
    _propagate_boilerplate_flags(nodes)
    return nodes


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return Element(tag, "", tag in _BOILERPLATE_TAGS, parent)
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Heading ids are anchors derived from the heading text, so they can contain arbitrary words.
    if {tag, parent.tag} & _HEADING_TAGS and attrs.get(
        "id"
    ) not in _BOILERPLATE_KEYWORDS:
        attrs.pop("id", None)
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    style = attrs.get("style", "").lower().replace(" ", "")
    is_hidden = "hidden" in attrs or "display:none" in style
    is_styled = tag in _STYLED_TAGS or (tag, names.strip()) == ("tr", "header")
    words = map(
        str.lower, _NAME_WORD_PATTERN.findall(_CONTENT_NAME_PATTERN.sub("", names))
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or not (
        is_styled or _BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    # Drop additional classes and trailing digits, which tend to vary between pages.
    name = "".join(names.split()[:1]).rstrip("0123456789")
    return Element(tag, name, is_hidden or is_boilerplate, parent)


def _assign_roles(elements: list[Element]) -> None:
    """Assign path hashes from tag and name, adding sibling position for unnamed layout containers."""
    root, *descendants = elements
    parents = {element.parent for element in descendants}
    unnamed_child_counts = Counter({root: 0})
    for element in descendants:
        label = f"{element.tag}.{element.name}"
        is_unnamed_container = element in parents and label in (
            "div.",
            "table.",
            "tbody.",
            "tr.",
            "td.",
        )
        if is_unnamed_container and (
            element.parent in unnamed_child_counts or element.tag != "div"
        ):
            unnamed_child_counts.update({element.parent: 1, element: 0})
            label += str(unnamed_child_counts[element.parent])
        element.role = _hash(label, element.parent.role)


def _propagate_boilerplate_flags(nodes: list[Element | Block]) -> None:
    """Propagate boilerplate flags to descendants, exempting wrappers of the content and headline.

    A nested article is treated as a comment, and an article without a headline is treated as a
    teaser if a sibling article has one. Within an article, a `header` containing a heading starts a
    section and counts as content.
    """
    paragraph_chars: Counter[Element] = Counter()
    contains_main = set()
    contains_headline = set()
    heading_parents = set()
    landmarks = {}
    for node in reversed(nodes):
        if isinstance(node, Block):
            if node.element.tag == "p":
                paragraph_chars[node.element] += len(node.text) - node.link_chars
            continue
        paragraph_chars[node.parent] += paragraph_chars[node]
        for tag, containers in ("main", contains_main), ("h1", contains_headline):
            if node.tag == tag or node in containers:
                containers.update((node, node.parent))
        if node.tag in _HEADING_TAGS:
            heading_parents.add(node.parent)
    main_article_parents = {
        node.parent for node in contains_headline if node and node.tag == "article"
    }
    for node in nodes[1:]:
        if isinstance(node, Element):
            parent_landmark = landmarks.get(node.parent)
            landmarks[node] = (
                node.tag if node.tag in ("article", "main") else parent_landmark
            )
            if node.tag == "article":
                is_teaser = (
                    node.parent in main_article_parents
                    and node not in contains_headline
                )
                node.is_furniture |= parent_landmark == "article" or is_teaser
            is_main_region = (
                landmarks[node] is not None
                or 2 * paragraph_chars[node] > paragraph_chars[nodes[0]]
            )
            has_headline = node in contains_headline and node.tag not in (
                "aside",
                "footer",
                "nav",
            )
            is_section_header = (node.tag, parent_landmark) == (
                "header",
                "article",
            ) and node in heading_parents
            is_content = (
                node in contains_main
                or has_headline
                and is_main_region
                or is_section_header
            )
            node.is_furniture = (
                node.parent.is_furniture or node.is_furniture and not is_content
            )


def _hash(text: str, seed: int) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1
