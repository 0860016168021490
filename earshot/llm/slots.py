"""Tokenize a page and extract the text of its main slot using the host's template."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import takewhile
from typing import NamedTuple

from earshot.llm.markup import ROOT_ROLE, Block, Element

TOKEN_FIELDS = "token bigint, parent bigint, tag string, occurrences double, chars double, link_chars double"

_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Tags that hold only part of the content, so they are never treated as containers.
_TEXT_TAGS = _PROSE_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure header li ol pre table tbody th thead tr "
    "ul".split()
)

# Per-character weights for scoring main slot candidates. Plain slot text has weight 1.
_TEMPLATE_TEXT_WEIGHT = 0.05
_RECORD_WEIGHT = 0.25
_HEADLINED_WEIGHT = 3
# A landmark with no headline and less than this fraction of the top weight is treated as a teaser.
_LANDMARK_SHARE = 0.1
# A slot whose link density exceeds this threshold is treated as a menu.
_MENU_LINK_SHARE = 0.8


class Token(NamedTuple):
    """An element role, or a text block within one if `tag` is None, with per-page averages."""

    token: int
    parent: int | None
    tag: str | None
    occurrences: float
    chars: float
    link_chars: float


def extract_page_tokens(nodes: Iterable[Element | Block]) -> list[Token]:
    """Return distinct tokens in first-seen order. Character counts exclude boilerplate elements."""
    stats_by_token: dict[int, list] = {}
    for node in nodes:
        if isinstance(node, Element):
            parent = node.parent and node.parent.role
            stats_by_token.setdefault(node.role, [parent, node.tag, 0, 0, 0])[2] += 1
            continue
        text_stats = stats_by_token.setdefault(
            node.token, [node.element.role, None, 0, 0, 0]
        )
        text_stats[2] += 1
        if not node.element.is_furniture:
            for stats in text_stats, stats_by_token[node.element.role]:
                stats[3] += len(node.text)
                stats[4] += node.link_chars
    return [Token(token, *stats) for token, stats in stats_by_token.items()]


def build_template_tree(tokens: Iterable[Token]) -> dict[int, Token]:
    """Build the template from the valid-class tokens reachable from the root, parents first."""
    children = defaultdict(list)
    for token in tokens:
        children[token.parent].append(token)
    reachable = children[None]
    for token in reachable:
        reachable.extend(children[token.token])
    return {token.token: token for token in reachable}


def extract_main_text(
    nodes: Sequence[Element | Block], template: dict[int, Token]
) -> str:
    """Return the main slot's text, excluding template text, boilerplate elements and menus.

    Roles missing from the template (possibly all of them) fall back to this page's statistics.
    """
    roles = {role: token for role, token in template.items() if token.tag is not None}
    for token in extract_page_tokens(nodes):
        if token.tag is not None:
            roles.setdefault(token.token, token)
    template_chars: Counter[int] = Counter()
    for token in template.values():
        if token.tag is None:
            template_chars[token.parent] += token.chars

    elements = [
        node for node in nodes if isinstance(node, Element) and not node.is_furniture
    ]
    main_roles = {
        _find_main_element(
            elements, _compute_container_weights(roles, template_chars)
        ).role
    }
    for role, token in roles.items():
        if token.parent in main_roles:
            main_roles.add(role)
    # If the main slot is mostly template text, the host's pages are duplicates, so keep that text.
    pages_are_duplicates = (
        sum(2 * template_chars[role] - roles[role].chars for role in main_roles) > 0
    )

    def is_content(block: Block) -> bool:
        role = roles[block.element.role]
        is_menu = (
            role.tag not in _PROSE_TAGS
            and role.link_chars > _MENU_LINK_SHARE * role.chars
        )
        is_template_text = block.token in template and not pages_are_duplicates
        return not (block.element.is_furniture or is_menu or is_template_text)

    blocks = [node for node in nodes if isinstance(node, Block) and is_content(node)]
    body = [block for block in blocks if block.element.role in main_roles]
    if not any(block.element.tag == "h1" for block in body):
        body[:0] = _select_lead_blocks(
            takewhile(lambda block: block.element.role not in main_roles, blocks)
        )
    return "\n".join(block.text for block in body)


def _select_lead_blocks(preceding_blocks: Iterable[Block]) -> list[Block]:
    """Return the last headline before the main slot and the sibling prose blocks that follow it."""
    lead_blocks: list[Block] = []
    for block in preceding_blocks:
        if block.element.tag == "h1":
            lead_blocks = [block]
        elif lead_blocks and block.element.parent is lead_blocks[0].element.parent:
            if block.element.tag in _PROSE_TAGS:
                lead_blocks.append(block)
    return lead_blocks


def _compute_container_weights(
    roles: dict[int, Token], template_chars: Counter[int]
) -> Counter[int]:
    """Add each role's weighted text length to the nearest container that occurs once per page.

    Text in repeated records, such as comments and teasers, weighs less than repeated paragraphs.
    """
    weights: Counter[int] = Counter()
    container_by_role = {None: (ROOT_ROLE, 1.0)}
    headline_containers = set()
    for role, token in roles.items():
        if token.occurrences <= 1 and token.tag not in _TEXT_TAGS:
            container_by_role[role] = container, weight = role, 1.0
        else:
            container, weight = container_by_role[token.parent]
            container_by_role[role] = container, (
                _RECORD_WEIGHT if token.occurrences > 1 else weight
            )
        content_chars = max(0, token.chars - token.link_chars - template_chars[role])
        weights[container] += weight * (
            content_chars + _TEMPLATE_TEXT_WEIGHT * template_chars[role]
        )
        if token.tag == "h1" and content_chars:
            headline_containers.add(container)
    for container in headline_containers:
        weights[container] *= _HEADLINED_WEIGHT
    return weights


def _find_main_element(elements: Sequence[Element], weights: Counter[int]) -> Element:
    """Find the highest-weight container, searching `article`, then `main`, then the whole page.

    A match inside a landmark expands to the whole landmark, unless the landmark is `main` and the
    container holds the headline.
    """
    for tag in "article", "main":
        landmarks: dict[Element, Element] = {}
        for element in elements:
            if element.parent in landmarks or element.tag == tag:
                landmarks[element] = landmarks.get(element.parent, element)
        best = max(landmarks, key=lambda element: weights[element.role], default=None)
        headline_parents = {
            element.parent for element in landmarks if element.tag == "h1"
        }
        min_weight = 0 if headline_parents else _LANDMARK_SHARE * max(weights.values())
        if best and weights[best.role] > min_weight:
            return (
                best if best in headline_parents and tag == "main" else landmarks[best]
            )
    return max(elements, key=lambda element: weights[element.role])
