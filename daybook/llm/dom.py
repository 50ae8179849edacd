"""Parse possibly malformed HTML into a tree of layout regions and their text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"|(?P<raw>script|style|title|textarea)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTR_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_HIDDEN_ATTR_PATTERN = re.compile(
    r"""(?i)^(?:[^"']|"[^"]*"|'[^']*')*?\s(?:hidden(?![\w-])|style=["'][^"']*display:\s*none)"""
)

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_REGION_TAGS = _BOILERPLATE_TAGS | set("article center div main section".split())
_LAYOUT_TAGS = set("dl ol table td ul".split())
_FLOW_TAGS = set(
    "address blockquote caption dd details dt figcaption figure li p pre th tr".split()
)
_HEADING_TAGS = {"summary", *(f"h{level}" for level in range(1, 7))}
_BLOCK_TAGS = _REGION_TAGS | _LAYOUT_TAGS | _FLOW_TAGS | _HEADING_TAGS
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies share sidebar social sponsor"
    " sponsored subscribe".split()
)


def fingerprint(*parts: object) -> int:
    """Return a signed 64-bit hash of the arguments."""
    return xxh3_64_intdigest("\0".join(map(str, parts)).encode()) - 2**63


@dataclass
class Region:
    """A layout element. Paragraphs and headings count as text of their enclosing region.

    Attributes:
        signature: the tag plus its class, id and role tokens, with digits removed.
        is_furniture: whether the markup identifies the region as boilerplate.
        style: the signatures of its direct child blocks, which define its presentation style.
        key: its node id in the site style tree, shared by pages with the same structure.
    """

    parent: int
    signature: str
    is_furniture: bool = False
    in_article: bool = False
    has_headline: bool = False
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    key: int = 0


class _OpenElement(NamedTuple):
    tag: str
    region: int
    block_depth: int
    hidden: bool


class Page:
    """A parsed page: ``regions`` in preorder and (region index, text) ``blocks`` in page order."""

    def __init__(self, markup: str | None, site: str) -> None:
        self.regions = [Region(-1, "body", key=fingerprint(site))]
        self.blocks = []
        self._open = [_OpenElement("body", 0, 0, False)]
        self._depths = defaultdict(list)
        self._pieces = []
        markup = (markup or "").removeprefix("\ufeff")
        position = 0
        for token in _MARKUP_PATTERN.finditer(markup):
            self._text(markup[position : token.start()])
            position = token.end()
            tag = (token["tag"] or "").lower()
            if tag in ("br", "hr"):
                self._text(" ")
            elif token["end"]:
                self._end(tag)
            elif tag and tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
                self._start(tag, token["rest"])
        self._text(markup[position:])
        self._flush()
        self._place_regions()

    def _text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            # Python rejects integers with thousands of digits, which are invalid code points anyway.
            text = (
                html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            if self._depths["a"]:
                self.regions[self._open[-1].region].link_chars += len(
                    " ".join(text.split())
                )

    def _flush(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((self._open[-1].region, text))
            self.regions[self._open[-1].region].chars += len(text)
        self._pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            while (
                enclosing_tag := self._open[self._open[-1].block_depth].tag
            ) in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(enclosing_tag)
            self._flush()
        elif attributes.endswith("/") and tag != "a":
            return
        parent, depth = self._open[-1], len(self._open)
        hidden = (
            parent.hidden
            or tag in _NON_TEXT_TAGS
            or bool(_HIDDEN_ATTR_PATTERN.match(attributes))
        )
        region_idx = (
            self._enter(tag, attributes)
            if tag in _BLOCK_TAGS and not hidden
            else parent.region
        )
        block_depth = depth if tag in _BLOCK_TAGS else parent.block_depth
        self._open.append(_OpenElement(tag, region_idx, block_depth, hidden))
        self._depths[tag].append(depth)

    def _enter(self, tag: str, attributes: str) -> int:
        """Register a block element and return the index of its region, either new or enclosing."""
        parent_idx = self._open[-1].region
        parent = self.regions[parent_idx]
        names = set(
            re.findall(
                "[a-z]+", " ".join(_NAME_ATTR_PATTERN.findall(attributes)).lower()
            )
        )
        parent.style.append(signature := ".".join([tag, *sorted(names)]))
        parent.has_headline |= tag in ("h1", "main")
        markers = names & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
        is_boilerplate = bool(markers - {"header"} if parent.in_article else markers)
        is_layout = not parent.in_article and (tag in _LAYOUT_TAGS or bool(names))
        if not (tag in _REGION_TAGS or is_boilerplate or is_layout):
            return parent_idx
        in_article = parent.in_article or tag == "article"
        self.regions.append(Region(parent_idx, signature, is_boilerplate, in_article))
        return len(self.regions) - 1

    def _end(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if depth <= self._open[-1].block_depth:
            self._flush()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _place_regions(self) -> None:
        """Assign style tree keys, disambiguating same-signature siblings by parent style and position."""
        sibling_counts = Counter((r.parent, r.signature) for r in self.regions)
        ordinals = Counter()
        styles = [fingerprint(*region.style) for region in self.regions]
        for region in self.regions[1:]:
            ordinals[group := (region.parent, region.signature)] += 1
            position = (
                (styles[region.parent], ordinals[group])
                if sibling_counts[group] > 1
                else ()
            )
            region.key = fingerprint(
                self.regions[region.parent].key, region.signature, *position
            )
