"""Naive reference implementations, used as test oracles for logic that SQL cannot express."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from blendrank.functions.markup import Layout, Selector
from blendrank.layouts import LAYOUTS


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def text(self) -> str:
        return "".join(node for node in self.descendants() if isinstance(node, str))

    def descendants(self) -> Iterator:
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, Element):
                stack += node.children[::-1]

    def find_all(self, selector: Selector) -> list["Element"]:
        return [
            node
            for node in self.descendants()
            if isinstance(node, Element) and node.fits(selector)
        ]

    def fits(self, selector: Selector) -> bool:
        required = (selector.css_class or "").split()
        classes = (self.attributes.get("class") or "").split()
        class_matches = (
            required == classes if len(required) > 1 else set(required) <= set(classes)
        )
        return (
            self.tag == selector.tag
            and class_matches
            and selector.title in (None, self.attributes.get("title"))
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.open.append(element)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse_page(html: str, layout: Layout) -> dict[str, list]:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    root = builder.open[0]
    if layout.card is None:
        return {
            name: [node.text() for node in root.find_all(selector)]
            for name, selector in layout.fields.items()
        }
    return {
        name: [
            next((node.text() for node in card.find_all(selector)), None)
            for card in root.find_all(layout.card)
        ]
        for name, selector in layout.fields.items()
    }


def _parse_captures(captures: list[dict], source: str) -> Iterator[tuple[dict, dict]]:
    for page in {page["capture_id"]: page for page in captures}.values():
        if page["source"] == source and page["html"] is not None:
            yield page, parse_page(page["html"], LAYOUTS[source])


def extract_line_cards(captures: list[dict]) -> list[dict]:
    return [
        page
        | {
            "card_no": card_no,
            "player": player,
            "stat": page["page_key"],
            "value": label.split()[1],
        }
        for page, fields in _parse_captures(captures, "lines")
        for card_no, (player, label) in enumerate(
            zip(fields["player"], fields["label"])
        )
        if player is not None and len((label or "").split()) > 1
    ]


def extract_list_rows(captures: list[dict], source: str) -> list[dict]:
    return [
        page
        | {"row_no": row_no}
        | {name: values[row_no] for name, values in fields.items()}
        for page, fields in _parse_captures(captures, source)
        if min(map(len, fields.values())) >= 50
        for row_no in range(50)
    ]


def extract_tables(captures: list[dict]) -> dict[str, list[dict]]:
    """Extract the three raw tables from page captures, assigning row IDs in ``capture_id`` order."""
    sorted_captures = sorted(captures, key=lambda page: page["capture_id"])
    return {
        "prop_lines": [
            row | {"line_id": i}
            for i, row in enumerate(extract_line_cards(sorted_captures))
        ],
        "adp_raw": [
            row | {"row_id": i}
            for i, row in enumerate(extract_list_rows(sorted_captures, "adp"))
        ],
        "baseline_raw": [
            row | {"row_id": i}
            for i, row in enumerate(extract_list_rows(sorted_captures, "baseline"))
        ],
    }


def levenshtein(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous, costs = costs, [i]
        for j, right_char in enumerate(right, 1):
            costs.append(
                min(
                    previous[j] + 1,
                    costs[-1] + 1,
                    previous[j - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def kmeans(values: list[float], k: int, max_iterations: int) -> list[tuple[int, float]]:
    centroids = [
        max(values) - (i + 0.5) * (max(values) - min(values)) / k for i in range(k)
    ]
    for _ in range(max_iterations):
        labels = [
            min(range(k), key=lambda i: round(abs(value - centroids[i]), 8))
            for value in values
        ]
        for i in set(labels):
            centroids[i] = sum(
                value for value, cluster in zip(values, labels) if cluster == i
            ) / labels.count(i)
    return [(cluster + 1, centroids[cluster]) for cluster in labels]
