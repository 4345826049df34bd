"""Extract the text of selected elements from an HTML page. This is the per-page step of the extraction operators.

Captured pages are not well-formed, which rules out Spark's ``xpath``. The parsing rules are minimal: an end tag
closes the nearest open element with the same name and all its descendants, an unclosed element ends with its
parent even if it is written as ``<a/>``, and the contents of comments, scripts and styles are ignored.

The module imports only the standard library, so it can be serialized with the task and sent to executors.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from html import unescape
from itertools import islice
from operator import itemgetter
from typing import Self

# The void elements of the HTML standard, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches one markup construct (if the "<" starts one) and the text that follows it.
_TOKEN = re.compile(
    r"""(<(?:
          /[^>]*+>?                                                         # end tag
        | !--.*?(?:-->|\Z)                                                  # comment
        | [!?][^>]*+>?                                                      # declaration
        | (?i:script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*+>|\Z))
        | (?i:style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*+>|\Z))
        | [a-zA-Z][^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|)[^>=]*+)*+>?       # start tag
    ))?((?(1)|<)[^<]*+)""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)(.*)>\Z", re.ASCII | re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

_OPENS, _CLOSES, _EMPTY = range(3)


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag and, optionally, CSS class and exact title.

    A single class matches any of the element's classes; multiple classes must equal its full class list.
    """

    tag: str
    css_class: str | None = None
    title: str | None = None

    def accepts(self, attributes: Mapping[str, str]) -> bool:
        if self.title is not None and attributes.get("title") != self.title:
            return False
        if self.css_class is None:
            return True
        expected = self.css_class.split()
        actual = attributes.get("class", "").split()
        return expected[0] in actual if len(expected) == 1 else expected == actual


@dataclass(frozen=True)
class Layout:
    """Selectors for named fields, applied within each ``card``, or to the whole page if no card is set."""

    fields: Mapping[str, Selector]
    card: Selector | None = None

    @classmethod
    def from_settings(cls, settings: Mapping) -> Self:
        """Build a layout from a config mapping.

        Example: ``{"card": {"tag": "li"}, "fields": {"link": {"tag": "a", "title": "More"}}}``.
        """
        fields = {
            name: Selector(**selector) for name, selector in settings["fields"].items()
        }
        return cls(fields, Selector(**settings["card"]) if "card" in settings else None)


class PageParser:
    """Parses pages that share a layout. Tags and much of the text repeat across pages, so parsed tokens are cached."""

    def __init__(self, layout: Layout):
        self._layout = layout
        self._selectors = [
            *layout.fields.values(),
            *([layout.card] if layout.card else []),
        ]
        self._open_by_name: dict[str, list] = defaultdict(list)
        self._known_tags: dict[str, tuple] = {}
        self._known_tokens: dict[str, tuple] = {}

    def read(self, html: str) -> dict[str, list[str | None]]:
        """Return, for each field, the text of every match, or of the first match in each card (None if absent)."""
        texts, spans = self._scan(html)

        def get_first_match_text(
            card: list[int], matches: list[list[int]]
        ) -> str | None:
            idx = bisect_right(matches, card[0], key=itemgetter(0))
            return (
                "".join(texts[slice(*matches[idx])])
                if idx < len(matches) and matches[idx][0] < card[1]
                else None
            )

        field_spans = zip(self._layout.fields, spans)
        if self._layout.card:
            return {
                field: [get_first_match_text(card, matches) for card in spans[-1]]
                for field, matches in field_spans
            }
        return {
            field: ["".join(texts[start:end]) for start, end in matches]
            for field, matches in field_spans
        }

    def _scan(self, html: str) -> tuple[list[str], list[list[list[int]]]]:
        """Tokenize the page. Return each token's text and, per selector, the token index spans of its matches."""
        texts = []
        spans = [[] for _ in self._selectors]
        open_elements = []
        token_cache = self._known_tokens
        chunks = iter(html.split("<"))
        offset = len(next(chunks))
        for chunk in chunks:
            if token := token_cache.get(chunk):
                offset += len(chunk) + 1
            else:
                token_match = _TOKEN.match(html, offset)
                offset = token_match.end()
                markup = token_match[1] or ""
                token = *(
                    self._known_tags.get(markup) or self._examine(markup)
                ), unescape(token_match[2])
                # Don't cache markup that contains another "<" or is truncated: it could end differently on another page.
                if n_extra_chunks := token_match[0].count("<") - 1:
                    next(islice(chunks, n_extra_chunks - 1, None))
                elif offset < len(html):
                    token_cache[chunk] = token
            tag_type, tag_stack, selector_indices, text = token
            if tag_type == _CLOSES:
                while tag_stack:
                    innermost_stack = open_elements.pop()
                    if span := innermost_stack.pop():
                        span[1] = len(texts)
                    if innermost_stack is tag_stack:
                        break
            else:
                span = selector_indices and [
                    len(texts),
                    len(html) if tag_type == _OPENS else len(texts),
                ]
                for idx in selector_indices:
                    spans[idx].append(span)
                if tag_type == _OPENS:
                    tag_stack.append(span)
                    open_elements.append(tag_stack)
            texts.append(text)
        for tag_stack in open_elements:
            tag_stack.clear()
        return texts, spans

    def _examine(self, markup: str) -> tuple[int, list, list[int]]:
        """Return a tag's type, the stack of open elements with the same name, and the matching selector indices."""
        tag_match = _TAG.match(markup)
        name = tag_match[2].lower() if tag_match else ""
        if name in ("", "script", "style"):
            return _EMPTY, [], []
        tag_type = _CLOSES if tag_match[1] else _EMPTY if name in _VOID_TAGS else _OPENS
        selector_indices = [
            idx
            for idx, selector in enumerate(self._selectors)
            if selector.tag.lower() == name
        ]
        if selector_indices:
            attributes = {
                key.lower(): unescape("".join(value))
                for key, *value in _ATTRIBUTE.findall(tag_match[3])
            }
            selector_indices = [
                idx
                for idx in selector_indices
                if self._selectors[idx].accepts(attributes)
            ]
        return self._known_tags.setdefault(
            markup, (tag_type, self._open_by_name[name], selector_indices)
        )
