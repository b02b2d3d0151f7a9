"""Parse a batch of HTML pages into an outline of their elements, nesting and text spans.

Nesting follows the source markup: no tags are implied and only void tags close implicitly. An end
tag closes everything up to the nearest open element with the same name, or is ignored if there is
none. Any elements still open are closed at the end of the page.

The outline is stored as arrays with one entry per tag. Pages from the same site share most of their
markup, so Python only loops over distinct fragments and the remaining unbalanced tags.
"""

import re
from collections import Counter
from collections.abc import Collection
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The elements that HTML defines as having no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
ASCII_SPACE = " \t\n\r\f"

_REGEX_FLAGS = re.ASCII | re.DOTALL | re.VERBOSE
_TAG_NAME_PATTERN = r"/?[a-zA-Z][^\s/>]*+"
_ATTRIBUTES_PATTERN = r"""(?:[^>=/]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)|/(?!>))*+"""
_IRREGULAR_MARKUP = re.compile(
    rf"""<(?! (?!script|style) /?[a-z][a-z0-9]*+ (?:\ [a-z]++="[^"<]*+")*+ > )
    (?: (?i:script[\s>].*?(?:</script\s*>|\Z) | style[\s>].*?(?:</style\s*>|\Z))
      | (?P<tag>{_TAG_NAME_PATTERN}{_ATTRIBUTES_PATTERN}/?>)
      | /?[a-zA-Z].*
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
      | (?P<text>)
    )""",
    _REGEX_FLAGS,
)
_TAG_AND_TEXT = re.compile(
    rf"(?:({_TAG_NAME_PATTERN})({_ATTRIBUTES_PATTERN})(/?))?>?(.*)", _REGEX_FLAGS
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _REGEX_FLAGS
)
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _decode_references(written: str) -> str:
    return (
        unescape(_DECIMAL_REFERENCE.sub(r"&#\1", written))
        if "&" in written
        else written
    )


def _normalise_markup(found: re.Match) -> str:
    """Rewrite markup so that every ``<`` starts a tag.

    Scripts, styles, comments, declarations and a truncated final tag become ``<>``, which only
    separates text nodes.
    """
    if found["tag"]:
        return "<" + found["tag"].replace("<", "&lt;")
    return "<>" if found["text"] is None else "&lt;"


def _parse_text_node(written: str) -> str | None:
    text = _decode_references(written)
    if text and not text.strip(ASCII_SPACE):
        return "\n" if "\n" in text else " "
    return text or None


def _parse_attribute(written: str, name: str) -> str | None:
    for attribute_name, *value_groups in reversed(_ATTRIBUTE.findall(written)):
        if attribute_name.lower() == name:
            return _decode_references("".join(value_groups))
    return None


def _find_element_ends(codes: np.ndarray, page_ends: np.ndarray) -> np.ndarray:
    """Return each element's end position, given a positive code per start tag and its negative per end tag."""
    ends = np.where(codes > 0, page_ends, np.arange(len(codes)))
    unmatched = np.flatnonzero(codes)
    # A start tag directly followed by its end tag always matches. Remove such pairs in vectorised passes
    # until too few are found to justify another pass.
    while True:
        starts, following = unmatched[:-1], unmatched[1:]
        paired = np.flatnonzero(
            (codes[starts] == -codes[following]) & (following < ends[starts])
        )
        if len(paired) <= len(unmatched) // 32:
            break
        ends[starts[paired]] = following[paired]
        unmatched = np.delete(unmatched, np.concatenate([paired, paired + 1]))

    current_page_end = None
    stack = []
    open_counts = Counter()
    for position, code, page_end in zip(
        unmatched.tolist(), codes[unmatched].tolist(), page_ends[unmatched].tolist()
    ):
        if page_end != current_page_end:
            current_page_end = page_end
            stack = []
            open_counts = Counter()
        if code > 0:
            stack.append((position, code))
            open_counts[code] += 1
        elif open_counts[-code]:
            closed_code = None
            while closed_code != -code:
                start, closed_code = stack.pop()
                ends[start] = position
                open_counts[closed_code] -= 1
    return ends


class Outline:
    """The tags of a batch of pages in document order. Elements are identified by their start tag's position.

    Attributes:
        pages: The position of each page's unnamed root element.
        ends: The position at which each element's content ends.
        text_positions: The sorted positions of the tags that are followed by text.
    """

    def __init__(self, html: pa.Array):
        normalised = [
            "<>" + _IRREGULAR_MARKUP.sub(_normalise_markup, page or "")
            for page in html.to_pylist()
        ]
        split = pc.split_pattern(pa.array(normalised, pa.string()), "<")
        fragments = split.flatten().dictionary_encode()
        tags, self._attributes, slashes, texts = zip(
            *(
                _TAG_AND_TEXT.match(fragment).groups("")
                for fragment in fragments.dictionary.to_pylist()
            )
        )
        tags = [tag.lower() for tag in tags]
        self._piece_at = fragments.indices.to_numpy().astype(np.intp)
        self._names = pa.array(
            [tag if tag[:1].isalpha() else None for tag in tags], pa.string()
        )
        self._texts = pa.array(map(_parse_text_node, texts), pa.string())
        self.text_positions = self._positions(self._texts.is_valid())

        tag_ids = {
            name: tag_id
            for tag_id, name in enumerate({tag.lstrip("/") for tag in tags}, 1)
        }
        codes = [
            (
                -tag_ids[tag[1:]]
                if tag.startswith("/")
                else 0 if slash or not tag or tag in VOID_TAGS else tag_ids[tag]
            )
            for tag, slash in zip(tags, slashes)
        ]
        offsets = split.offsets.to_numpy().astype(np.int64)
        self.pages = offsets[:-1]
        self.ends = _find_element_ends(
            np.array(codes)[self._piece_at], np.repeat(offsets[1:], np.diff(offsets))
        )
        self.ends[self.pages] = offsets[1:]

    def _positions(self, fragment_mask: pa.Array) -> np.ndarray:
        return np.flatnonzero(np.asarray(fragment_mask).take(self._piece_at))

    def elements(self, tags: Collection[str] = ()) -> np.ndarray:
        """Return the elements matching ``tags``, or all elements if ``tags`` is empty."""
        return self._positions(
            pc.is_in(self._names, pa.array(tags)) if tags else self._names.is_valid()
        )

    def depths(self, elements: np.ndarray) -> np.ndarray:
        """Count how many of ``elements`` enclose each position, including one position past the end."""
        parents = elements[self.ends[elements] > elements]
        size = len(self.ends) + 1
        return np.cumsum(
            np.bincount(parents + 1, minlength=size)
            - np.bincount(self.ends[parents], minlength=size)
        )

    def names(self, elements: np.ndarray) -> pa.Array:
        """Return the elements' tag names in lower case."""
        return self._names.take(self._piece_at[elements])

    def texts(self, positions: np.ndarray) -> pa.Array:
        """Return the text node that follows each tag."""
        return self._texts.take(self._piece_at[positions])

    def attribute(self, elements: np.ndarray, name: str) -> pa.Array:
        """Return each element's decoded attribute value, using the last occurrence if it is repeated."""
        values = {raw: _parse_attribute(raw, name) for raw in set(self._attributes)}
        return pa.array(map(values.get, self._attributes), pa.string()).take(
            self._piece_at[elements]
        )
