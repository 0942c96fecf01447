"""Extract ``article`` elements from an HTML page. Runs on executors and uses only the standard library.

An element is closed by its own end tag, an ancestor's end tag or the end of the page; unmatched end
tags are ignored. Its text is the concatenation of the stripped text nodes between tags or comments.

Tokenizing the page with a single regex is several times faster than ``html.parser`` and gives the same
result on every Python version.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

# HTML void elements, which cannot have content.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}

# Tags to extract from each article, mapped to the attribute to capture.
_EXTRACTED_TAG_ATTRIBUTES = {
    "a": "href",
    "p": None,
    "span": "itemprop",
    "relative-time": "datetime",
    "time": "datetime",
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: script(?=[\s>]) {_ATTRIBUTES_PATTERN} (?<!/)> .*? (?:</script\s*>|\Z)
            | style(?=[\s>]) {_ATTRIBUTES_PATTERN} (?<!/)> .*? (?:</style\s*>|\Z)
            | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES_PATTERN}) >
            | !-- .*? (?:-->|\Z)
            | [a-z!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def _get_attribute(attributes: str, target_name: str | None) -> str | None:
    for name, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE_RE.findall(attributes)
    ):
        if name.lower() == target_name:
            return unescape(double_quoted or single_quoted or unquoted)
    return None


def read_articles(html: str) -> Iterator[tuple]:
    """Yield each article's 1-based position and its ``(tag, attribute, text)`` elements in document order."""
    text_nodes, elements, articles = [], [], []
    # Each open element tracks a [start, end] span: into ``elements`` for articles, into ``text_nodes`` otherwise.
    stack, depths = [], defaultdict(int)
    tokens = iter([*_MARKUP_RE.split(html), None, None])
    for text, tag, attributes in zip(tokens, tokens, tokens, strict=True):
        if text and not text.isspace():
            text_nodes.append(unescape(text).strip())
        if tag is None or (tag := tag.lower()) in _VOID_TAGS:
            continue
        if tag[0] == "/":
            tag = tag[1:]
        else:
            content = elements if tag == "article" else text_nodes
            span = [len(content), None]
            stack.append((tag, span, content))
            depths[tag] += 1
            if tag == "article":
                articles.append(span)
            elif tag in _EXTRACTED_TAG_ATTRIBUTES:
                elements.append(
                    (
                        tag,
                        _get_attribute(attributes, _EXTRACTED_TAG_ATTRIBUTES[tag]),
                        span,
                    )
                )
            # A trailing slash makes the tag self-closing, unless it is part of an unquoted attribute value.
            if not (
                attributes.endswith("/")
                and _ATTRIBUTE_RE.sub("", attributes).endswith("/")
            ):
                continue
        closed_tag = None
        while depths[tag] and closed_tag != tag:
            closed_tag, span, content = stack.pop()
            depths[closed_tag] -= 1
            span[1] = len(content)

    for position, (first, last) in enumerate(articles, start=1):
        yield position, [
            (tag, value, "".join(text_nodes[start:end]))
            for tag, value, (start, end) in elements[first:last]
        ]
