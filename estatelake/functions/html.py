"""Lenient HTML parsing for saved pages that are too malformed for Spark's XML functions.

Only raw strings are returned; all validation and cleaning is done with Spark expressions.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Matches all markup. Only element tags fill the two capture groups: name and attributes.
MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?i:script(?=[\s/>]).*?(?:</script\s*>|\Z) | style(?=[\s/>]).*?(?:</style\s*>|\Z))
      | (/?[a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >
      | /?[a-zA-Z].*\Z          # a tag that the end of the page cuts off
      | [!?][^>]*>?
    )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Named entities in attributes require a semicolon, which keeps `?a=1&copy=2` intact.
ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&(?:#\w+;?|\w+;)")

# HTML void elements, which have no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SELF_CLOSING = ("/", " /", '"/', "'/")
ROOT = -1


class TagSelector(NamedTuple):
    """Selects elements by tag `name`, optionally requiring `attribute` to equal `value`.

    A class matches if it is one of the element's classes, and the name `*` matches any element.
    """

    name: str
    attribute: str | None = None
    value: str = ""


class Field(NamedTuple):
    """A field to extract. Each selector in `path` takes its first match within the previous one.

    The value is the element's text, or its `attribute` if set. With `every`, the last selector
    takes all its matches and the value is a list.
    """

    path: tuple[TagSelector, ...]
    attribute: str | None = None
    every: bool = False


class Page:
    """A parsed HTML page whose elements are identified by the index of their start tag.

    Comments and scripts are ignored, and an unclosed element ends with its parent.
    """

    def __init__(self, html: str):
        self._texts, self._tags, self._attributes = split_markup(html)
        # The extra last entry is the end index of ROOT.
        self._ends = [len(self._tags)] * (len(self._tags) + 1)
        self._by_name: dict[str, list[int]] = defaultdict(list)
        self._matches: dict[TagSelector, list[int]] = {}
        self._nest()

    def find_all(self, selector: TagSelector, parent: int = ROOT) -> list[int]:
        """Return the descendants of `parent` that match `selector`, in document order."""
        if (matches := self._matches.get(selector)) is None:
            matches = self._matches[selector] = self._select(selector)
        return matches[
            bisect_right(matches, parent) : bisect_right(
                matches, self._ends[parent] - 1
            )
        ]

    def read(self, field: Field, parent: int = ROOT) -> str | list | None:
        """Return the value of `field`, or None if an element on its path is missing."""
        matches = [parent]
        for selector in field.path:
            if not matches:
                return None
            matches = self.find_all(selector, matches[0])
        if field.every:
            return [self._value(element, field.attribute) for element in matches]
        return self._value(matches[0], field.attribute) if matches else None

    def _value(self, element: int, attribute: str | None) -> str | None:
        if attribute is not None:
            return attribute_value(self._attributes[element], attribute)
        return "".join(self._texts[element + 1 : self._ends[element] + 1])

    def _select(self, selector: TagSelector) -> list[int]:
        if selector.name == "*":
            candidates = sorted(
                element for group in self._by_name.values() for element in group
            )
        else:
            candidates = self._by_name[selector.name]
        if selector.attribute is None:
            return candidates
        distinct_attrs = {self._attributes[element] for element in candidates}
        matching_attrs = {
            attrs for attrs in distinct_attrs if _matches_attribute(attrs, selector)
        }
        return [
            element
            for element in candidates
            if self._attributes[element] in matching_attrs
        ]

    def _nest(self) -> None:
        """Compute each element's end index, ignoring unmatched end tags."""
        ends = self._ends
        by_name = self._by_name
        open_elements = []
        open_tags = []
        for position, (tag, attrs) in enumerate(zip(self._tags, self._attributes)):
            if tag is None:
                continue
            if tag[0] != "/":
                by_name[tag].append(position)
                if tag in VOID_TAGS or (
                    attrs and attrs[-1] == "/" and attrs[-2:] in SELF_CLOSING
                ):
                    ends[position] = position
                else:
                    open_elements.append(position)
                    open_tags.append(tag)
            elif open_tags and (
                (name := tag[1:]) == open_tags[-1] or name in open_tags
            ):
                ends[open_elements.pop()] = position
                while open_tags.pop() != name:
                    ends[open_elements.pop()] = position


def split_markup(html: str) -> tuple[list[str], list[str | None], list[str]]:
    """Tokenize HTML into decoded text segments, lowercase tag names and raw attribute strings.

    End tags start with a slash. The tag is None for comments, scripts and declarations.
    """
    parts = MARKUP_PATTERN.split(html)
    texts = [_decode(text) if "&" in text else text for text in parts[::3]]
    return texts, [tag and tag.lower() for tag in parts[1::3]], parts[2::3]


def attribute_value(attrs: str, name: str) -> str | None:
    """Return the decoded value of `name` from a raw attribute string, or None if it is absent."""
    for attr_name, double_quoted, single_quoted, unquoted in ATTRIBUTE_PATTERN.findall(
        attrs
    ):
        if attr_name.lower() == name:
            value = double_quoted or single_quoted or unquoted
            return (
                ATTRIBUTE_ENTITY_PATTERN.sub(lambda m: _decode(m[0]), value)
                if "&" in value
                else value
            )
    return None


def _decode(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity with thousands of digits must not fail the whole batch.
        return text


def _matches_attribute(attrs: str, selector: TagSelector) -> bool:
    if selector.value not in attrs and "&" not in attrs:
        return False
    value = attribute_value(attrs, selector.attribute)
    return (
        selector.value in (value or "").split()
        if selector.attribute == "class"
        else value == selector.value
    )
