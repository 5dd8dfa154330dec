"""Parse an HTML page into a flat list of visible text blocks.

Parsing takes a single pass over the tags and runs in linear time, even on malformed markup.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Region types, inferred from a block's enclosing markup. FURNITURE means boilerplate. A form may
# wrap a whole page, so unlike other boilerplate it can contain the article.
UNMARKED, MAIN, ARTICLE, FORM, FURNITURE, HIDDEN = range(6)

# HTML elements grouped by how they render text. All others start a new block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Elements that group blocks into a container.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)

# Opening one of these elements closes the listed ones; opening any block closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer "
    "gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Full class, id or role names that identify the article or main content, or only describe layout.
ARTICLE_NAME = re.compile(r"(article|entry|post|story)([-_]*(body|content|text))?")
MAIN_NAME = re.compile(r"main|(main[-_]*)?content")
LAYOUT_NAME = re.compile(
    r"(^|[-_])(category|has|no|tag|with|without)[-_]|[-_](closed|open)$"
)

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """Text with whitespace collapsed. `start` is its page offset and `box` is its container ID."""

    start: int
    text: str
    n_words: int
    link_density: float
    tag: str
    region: int
    box: int


class _Element(NamedTuple):
    tag: str
    region: int
    in_link: bool
    block_tag: str
    box: int


def parse_text_blocks(page: str) -> list[Block]:
    """Return the non-empty text blocks in document order, with character references decoded."""
    blocks = []
    fragments = []
    link_fragments = []
    block_start = None
    for start, text, element in _pieces(page):
        if text is not None:
            fragments.append(text)
            if element.in_link:
                link_fragments.append(text)
            if block_start is None and text.strip():
                block_start = start, element
            continue
        if block_start:
            words, (start, element) = "".join(fragments).split(), block_start
            link_density = min(len(" ".join(link_fragments).split()) / len(words), 1.0)
            context = element.block_tag, element.region, element.box
            blocks.append(
                Block(start, " ".join(words), len(words), link_density, *context)
            )
        fragments = []
        link_fragments = []
        block_start = None
    return blocks


def _pieces(page: str) -> Iterator[tuple[int, str | None, _Element]]:
    """Yield `(offset, text, element)` per visible text fragment. `text` is None at a block's end."""
    stack = [_Element("", UNMARKED, False, "", -1)]
    open_counts = Counter()

    def close_tag(tag: str) -> None:
        remaining = open_counts[tag] - 1
        while open_counts[tag] > remaining >= 0:
            open_counts[stack.pop().tag] -= 1

    for tag_index, (start, text, is_end, tag, attributes) in enumerate(
        _iter_tags(page)
    ):
        is_visible = stack[-1].region != HIDDEN
        if text and is_visible:
            yield start, html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", text)), stack[-1]
        if tag == "br" and is_visible:
            yield start, " ", stack[-1]
        if not tag:
            continue
        is_block = tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS
        if is_end:
            close_tag(tag)
        while (
            not is_end
            and is_block
            and stack[-1].block_tag in ("p", *IMPLIED_END_TAGS.get(tag, ()))
        ):
            close_tag(stack[-1].block_tag)
        parent = stack[-1]
        if is_block and parent.region != HIDDEN:
            yield start, None, parent
        if not (
            is_end or tag in VOID_TAGS or (attributes.endswith("/") and tag != "a")
        ):
            region = _classify_region(tag, attributes, parent.region)
            is_link = tag == "a" and ("href" in attributes.lower() or not attributes)
            block_tag = parent.block_tag if tag in INLINE_TAGS else tag
            container_id = tag_index if tag in CONTAINER_TAGS else parent.box
            stack.append(
                _Element(
                    tag, region, parent.in_link or is_link, block_tag, container_id
                )
            )
            open_counts[tag] += 1
    yield len(page), None, stack[-1]


def _iter_tags(page: str) -> Iterator[tuple[int, str, bool, str, str]]:
    """Yield `(offset, text, is_end, tag, attributes)` for each text span and any tag after it."""
    offset = int(page.startswith("\ufeff"))
    while match := _MARKUP.search(page, offset):
        slash, tag, attributes = match.groups("")
        tag, end = tag.lower(), match.end()
        if tag in RAW_TEXT_TAGS:
            if not slash and not attributes.endswith("/"):
                closing_tag = re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE).search(
                    page, end
                )
                end = closing_tag.end() if closing_tag else len(page)
            tag = ""
        yield offset, page[offset : match.start()], bool(slash), tag, attributes
        offset = end
    yield offset, page[offset:], False, "", ""


def _classify_region(tag: str, attributes: str, parent_region: int) -> int:
    attributes = attributes.lower()
    if parent_region == HIDDEN or tag in NON_TEXT_TAGS:
        return HIDDEN
    if (
        tag in ("html", "body")
        or tag in INLINE_TAGS
        and not re.search("hidden|none", attributes)
    ):
        return parent_region
    attr_map = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    style = attr_map.get("style", "").replace(" ", "")
    if "hidden" in attr_map or "display:none" in style or "visibility:hidden" in style:
        return HIDDEN
    if tag in INLINE_TAGS:
        return parent_region
    if tag == "main" or attr_map.get("role") == "main":
        return ARTICLE if parent_region == ARTICLE else MAIN

    raw_names = " ".join(
        attr_map.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = [name for name in raw_names.split() if not LAYOUT_NAME.search(name)]
    words = {word for name in names for word in re.findall("[a-z]+", name)}
    is_page_header = (tag == "header" or "header" in words) and parent_region != ARTICLE
    if (
        parent_region == FURNITURE
        or tag in BOILERPLATE_TAGS
        or words & BOILERPLATE_KEYWORDS
        or is_page_header
    ):
        return FURNITURE
    if tag == "form":
        return FORM
    if (
        tag == "article"
        or parent_region == ARTICLE
        or any(map(ARTICLE_NAME.fullmatch, names))
    ):
        return ARTICLE
    return MAIN if any(map(MAIN_NAME.fullmatch, names)) else parent_region
