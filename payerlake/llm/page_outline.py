"""Parse an HTML page into block elements, each with its text, generalised path and main-content score."""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

# HTML tags grouped by their role in text extraction.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main nav section td".split()
)
LIST_TAGS = frozenset("dl menu ol table ul".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS.union(
    "address blockquote caption dd details dt figcaption figure li p pre summary th tr".split()
)
BLOCK_TAGS = CONTAINER_TAGS | LIST_TAGS | PARAGRAPH_TAGS
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})

# Keywords in a class, id or role that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

MAX_PATH_STEPS = 6
# Fraction of a container's score that propagates to its parent. Repeated sibling containers, usually comments or
# teasers, propagate less. A container that holds the headline gets a boost.
SCORE_PROPAGATION_WEIGHT = 0.6
ITEM_SCORE_PROPAGATION_WEIGHT = 0.2
HEADLINE_BOOST = 2.0

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) (?:[^>]*+(?<=/)> | .*?(?:</\1[^>]*>|\Z))
           | (/?)([a-z][^\s/>]*) ((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DYNAMIC_CLASS = re.compile(r"(?:has|no|with|is|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Tag(NamedTuple):
    """A parsed start tag. ``step`` is its path segment: the name, classes and id, with page-specific parts removed."""

    name: str
    step: str = ""
    names: str = ""
    is_hidden: bool = False
    is_furniture: bool = False
    boost: float = 1.0


def _parse_tag(name: str, raw_attrs: str) -> Tag:
    attributes = {
        key.lower(): "".join(values) for key, *values in _ATTRIBUTE.findall(raw_attrs)
    }
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    names = [part for part in names if not _DYNAMIC_CLASS.match(part)]
    # Ignore a heading's id and class as hints: the id is derived from its text, and the class may contain "header".
    name_hints = "" if name in HEADING_TAGS else " ".join(names)
    hints = (
        f"{name_hints} {attributes.get('role', '')} {attributes.get('itemprop', '')}"
    )
    words = {word.lower() for word in _NAME_WORD.findall(hints)}
    return Tag(
        name,
        ".".join(
            [name, *sorted({re.sub(r"\d{2,}|(?<=[-_])\d", "", part) for part in names})]
        ),
        " ".join(names),
        name in INVISIBLE_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", ""))),
        name in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words),
        (
            3.0
            if name == "article"
            else 1.5 if name == "main" or not ARTICLE_WORDS.isdisjoint(words) else 1.0
        ),
    )


@dataclass(eq=False)
class Element:
    """A block element. Its counts cover all text in its subtree, except in boilerplate (``is_furniture``) descendants."""

    tag: Tag
    parent: "Element | None"
    steps: tuple[str, ...]
    is_furniture: bool
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    score: float = 0.0

    @property
    def path(self) -> str:
        return ">".join(self.steps)


class _OpenElement(NamedTuple):
    name: str
    block: Element
    is_muted: bool
    is_link: bool


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, name, raw_attrs)`` for each run of text and the tag that follows it."""
    parts = [*_MARKUP.split(page), None, None, "hr", ""]
    for text, slash, name, raw_attrs in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        decoded = (
            html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
        )
        yield decoded, bool(slash), (name or "").lower(), raw_attrs


class Outline:
    """A page's elements and text blocks in document order. Accepts any string; malformed HTML is parsed leniently."""

    def __init__(self, page: str):
        self._elements = [Element(Tag("div"), None, ("body",), False)]
        self._blocks: list[tuple[Element, str]] = []
        self._read(page)
        self._score()

    def _read(self, page: str) -> None:
        stack = [_OpenElement("", self._elements[0], False, False)]
        open_counts = Counter()
        tag_cache = {}
        text_parts = []
        link_chars = 0
        text_parent = self._elements[0]

        def close_tag(name: str) -> None:
            while open_counts[name]:
                open_counts[closed := stack.pop().name] -= 1
                if closed == name:
                    break

        for text, is_end_tag, name, raw_attrs in _tokenize_html(page):
            if text and not stack[-1].is_muted:
                text_parts.append(text)
                link_chars = link_chars + len(text.strip()) * stack[-1].is_link
                text_parent = stack[-1].block
            if is_end_tag:
                close_tag(name)
            elif (
                name
                and name not in VOID_TAGS
                and (name in BLOCK_TAGS or name == "a" or not raw_attrs.endswith("/"))
            ):
                tag = tag_cache.get((name, raw_attrs)) or tag_cache.setdefault(
                    (name, raw_attrs), _parse_tag(name, raw_attrs)
                )
                while name in BLOCK_TAGS and stack[-1].block.tag.name in (
                    "p",
                    *IMPLIED_END_TAGS.get(name, ()),
                ):
                    close_tag(stack[-1].block.tag.name)
                _, block, skip_text, is_link = stack[-1]
                if name in BLOCK_TAGS:
                    block = Element(
                        tag,
                        block,
                        (*block.steps, tag.step)[-MAX_PATH_STEPS:],
                        tag.is_furniture,
                    )
                    self._elements.append(block)
                skip_text = (
                    skip_text
                    or tag.is_hidden
                    or (tag.is_furniture and name not in BLOCK_TAGS)
                )
                stack.append(
                    _OpenElement(
                        name,
                        block,
                        skip_text,
                        is_link or (name == "a" and "href" in raw_attrs.lower()),
                    )
                )
                open_counts[name] += 1
            if text_parts and (
                stack[-1].block is not text_parent or name in ("br", "hr", "p")
            ):
                if block_text := " ".join("".join(text_parts).split()):
                    self._blocks.append((text_parent, block_text))
                    text_parent.blocks += 1
                    text_parent.characters += len(block_text)
                    text_parent.linked += link_chars
                    text_parent.score += max(len(block_text) - link_chars, 0)
                text_parts, link_chars = [], 0

    def _score(self) -> None:
        sibling_counts = Counter(
            (element.parent, element.tag.step) for element in self._elements
        )
        headline_parents = {
            element.parent for element in self._elements if element.tag.name == "h1"
        }
        for element in reversed(self._elements[1:]):
            name, parent = element.tag.name, element.parent
            if (
                name not in PARAGRAPH_TAGS
                and name != "td"
                and 3 * element.linked > 2 * element.characters
            ):
                element.is_furniture = True
            if not element.is_furniture:
                is_standalone = name in CONTAINER_TAGS and (
                    element.blocks > 1 or element.tag.names or name == "article"
                )
                is_item = (
                    name != "section"
                    and element.tag.names
                    and sibling_counts[parent, element.tag.step] > 2
                )
                parent.score += element.score * (
                    (
                        ITEM_SCORE_PROPAGATION_WEIGHT
                        if is_item
                        else SCORE_PROPAGATION_WEIGHT
                    )
                    if is_standalone
                    else 1
                )
                parent.blocks += element.blocks
                parent.characters += element.characters
                parent.linked += element.linked
        # Some sites wrap the whole page in a form or in an element with a boilerplate class, so nested content can
        # still score at a reduced weight.
        content_weights = {None: 1.0}
        for element in self._elements:
            local_weight = (
                (0.5 if element.tag.name == "form" else 0.0)
                if element.is_furniture
                else 1.0
            )
            content_weights[element] = content_weights[element.parent] * local_weight
            weight = content_weights[element] or 0.05 * (element.tag.boost > 1)
            boost = element.tag.boost * (
                HEADLINE_BOOST if element in headline_parents and element.parent else 1
            )
            element.score *= boost * weight * (not element.is_furniture)
        self._in_furniture = {
            element for element in self._elements if not content_weights[element]
        }

    def best(self, path_hashes: Sequence[int] = ()) -> Element:
        """Return the top-scoring container on the first path matched in ``path_hashes`` (CRC-32), or else overall."""
        containers = [
            element
            for element in reversed(self._elements)
            if element.tag.name in CONTAINER_TAGS
        ]
        hashes = (
            [crc32(element.path.encode()) for element in containers]
            if path_hashes
            else []
        )
        for target_hash in path_hashes:
            if matches := [
                element
                for element, path_hash in zip(containers, hashes)
                if path_hash == target_hash
            ]:
                return max(matches, key=lambda element: element.score)
        best = max(containers, key=lambda element: element.score)
        return best if best.score > 0 else self._elements[0]

    def text(self, container: Element) -> str:
        """Return the text of a container and its same-class siblings, with their headline and without boilerplate."""
        included, subtree = set(), set()
        for element in self._elements:
            is_sibling = (
                element.parent is container.parent
                and element.tag == container.tag
                and element.tag.names
            )
            if (
                element is container
                or is_sibling
                or (element.parent in included and not element.is_furniture)
            ):
                included.add(element)
            if element in included or element.parent in subtree:
                subtree.add(element)
        lines, headline = [], []
        for element, text in self._blocks:
            if element in included:
                lines.append(text)
            elif (
                not lines
                and element.tag.name == "h1"
                and (element in subtree or element not in self._in_furniture)
            ):
                headline = [text]
            elif not lines and element not in subtree:
                headline = []
        has_headline = any(element.tag.name == "h1" for element in included)
        return "\n".join(lines if has_headline or not lines else headline + lines)
