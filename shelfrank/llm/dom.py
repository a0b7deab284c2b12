"""A lenient HTML parser that builds an element tree and flags boilerplate based on its markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from shelfrank.plans.shipping import runs_on_executors

# HTML tags grouped by role.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup"}
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hr li ol p pre summary ul".split()
)
CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset footer form main menu nav section table "
    "tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
DOCUMENT_TAGS = {"html", "head", "body"}
LANDMARK_TAGS = {"article", "main"}
LIST_TAGS = {"ol", "ul"}

# Open elements that a start tag implicitly closes. Every block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tags, roles, classes and ids that indicate boilerplate rather than main content.
HEADER_WORDS = {"header", "masthead"}
BOILERPLATE_WORDS = HEADER_WORDS | set(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer form menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe toolbar".split()
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@runs_on_executors
@dataclass(eq=False, repr=False)
class Element:
    """A DOM node with child elements and text in document order. Counts cover the whole subtree."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    is_furniture: bool = False
    in_landmark: bool = False
    children: list["Element | str"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse(html: str) -> list[Element]:
    """Return visible elements in document order, body first, with character references decoded."""
    builder = _TreeBuilder()
    # The standard parser fails on unknown marked sections, which browsers skip as comments, and on
    # character references with thousands of digits. Eight digits already exceed the Unicode range.
    builder.feed(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html).replace("<![", "<!-["))
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("body")
        self.elements = [self.current]
        self.open_tags: Counter[str] = Counter()
        self.open_blocks = ["body"]
        self.unseen: Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            while (
                block := self.open_blocks[-1]
            ) == "p" or block in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block)
        elif tag == "a":
            self.handle_endtag(tag)

        attributes = {name: value or "" for name, value in attrs}
        element = _create_element(tag, attributes, self.current)
        should_skip = tag in IGNORED_TAGS or bool(attributes) and _is_hidden(attributes)
        if not self.unseen and not should_skip:
            self.current.children.append(element)
            self.elements.append(element)
        if tag not in VOID_TAGS:
            self.current = element
            self.open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                self.open_blocks.append(tag)
            if should_skip and not self.unseen:
                self.unseen = element

    def handle_endtag(self, tag: str) -> None:
        target_count = self.open_tags[tag] - 1
        while self.open_tags[tag] > target_count >= 0:
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS:
                self.open_blocks.pop()
            if closed is self.unseen:
                self.unseen = None

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.current.children.append(data)


def _create_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    words = {tag}
    if attributes:
        # Heading and paragraph ids are generated from their text, so they do not indicate a role.
        attr_names = (
            ("class", "role", "id")
            if tag in CONTAINER_TAGS or tag in LIST_TAGS
            else ("class", "role")
        )
        attr_text = " ".join(attributes.get(name, "") for name in attr_names)
        words.update(map(str.lower, NAME_WORD_PATTERN.findall(attr_text)))
    if parent.in_landmark:
        words -= HEADER_WORDS
    is_boilerplate = not words.isdisjoint(BOILERPLATE_WORDS)
    in_landmark = parent.in_landmark or tag in LANDMARK_TAGS
    return Element(
        tag, parent, attributes.get("class", ""), is_boilerplate, in_landmark
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
