"""A reference DOM tree built on the standard library's HTMLParser, used to verify the library's own HTML outline."""

from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

# HTML void elements, which cannot have content.
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    def __init__(self, tag: str, attributes: dict, parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.classes = attributes.get("class", "").split()
        self.href = attributes.get("href")
        self.content = []

    def walk(self) -> Iterator["Element | str"]:
        stack = self.content[::-1]
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, Element):
                stack.extend(node.content[::-1])

    def all(self, tag: str | None, *classes: str) -> list["Element"]:
        elements = (node for node in self.walk() if isinstance(node, Element))
        return [
            element
            for element in elements
            if tag in (None, element.tag) and set(classes) <= set(element.classes)
        ]

    def first(self, tag: str | None, *classes: str) -> "Element | None":
        return next(iter(self.all(tag, *classes)), None)

    def children(self, *tags: str) -> list["Element"]:
        return [
            node
            for node in self.content
            if isinstance(node, Element) and node.tag in tags
        ]

    def enclosing(self, tag: str) -> "Element | None":
        ancestor = self.parent
        while ancestor and ancestor.tag != tag:
            ancestor = ancestor.parent
        return ancestor

    @property
    def nodes(self) -> list[str]:
        text_nodes = [node for node in self.walk() if isinstance(node, str)]
        return [
            ("\n" if "\n" in text else " ") if set(text) <= set(" \t\n\r\f") else text
            for text in text_nodes
        ]

    @property
    def text(self) -> str:
        return "".join(self.nodes).strip()

    @property
    def tokens(self) -> list[str]:
        return [node.strip() for node in self.nodes if node.strip()]

    @property
    def tight(self) -> str:
        return "".join(self.tokens)

    @property
    def lines(self) -> list[str]:
        lines = [""]
        for node in self.walk():
            if isinstance(node, str):
                lines[-1] += node.strip()
            elif node.tag == "br":
                lines.append("")
        return lines


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element("", {}, None)
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        element = Element(tag, {name: value or "" for name, value in attrs}, self.open)
        if tag not in self.CDATA_CONTENT_ELEMENTS:
            self.open.content.append(element)
        if tag not in VOID_TAGS:
            self.open = element

    def handle_endtag(self, tag):
        self.in_text = False
        if closed_element := (
            self.open if self.open.tag == tag else self.open.enclosing(tag)
        ):
            self.open = closed_element.parent

    def handle_data(self, data):
        self.open.content.append(
            self.open.content.pop() + data if self.in_text else data
        )
        self.in_text = True

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_pi = handle_comment


@cache
def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
