"""Paragraph text extraction from HTML pages."""

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.types import StringType

from loomstat.functions.columns import ColumnLike, column
from loomstat.functions.text import collapse_whitespace

# The HTML elements that have no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)
    | <[!?][^<>]*>
    | <(?P<closing>/?)(?P<name>[a-z][^\s/<>]*+)(?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+>
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


def html_paragraph_text(page: ColumnLike) -> Column:
    """Extract the text of a page's ``p`` elements as a single line, decoding character references once.

    Comments, scripts and styles are ignored. A paragraph ends at the next ``p`` tag, the end tag of an enclosing
    element, or the end of the page, so unclosed tags and truncated pages are tolerated.
    """

    @arrow_udf(StringType())
    def extract_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_paragraphs(text or "") for text in pages.to_pylist()], pa.string()
        )

    return collapse_whitespace(
        extract_text(when(column(page).rlike("<[pP]"), column(page)))
    )


def _extract_paragraphs(page: str) -> str:
    """Extract paragraph text in Python, as column expressions cannot track nesting to find where a paragraph ends."""
    fragments, position = [], 0
    open_elements, open_counts = [], Counter()
    for tag in _MARKUP.finditer(page):
        if open_counts["p"]:
            fragments.append(_unescape_html(page[position : tag.start()]))
        position = tag.end()
        name = (tag["name"] or "").lower()
        if open_counts[name] and (tag["closing"] or name == "p"):
            closed = None
            while closed != name:
                closed = open_elements.pop()
                open_counts[closed] -= 1
        if name and not tag["closing"] and name not in _VOID_ELEMENTS:
            open_elements.append(name)
            open_counts[name] += 1
            if name == "p":
                fragments.append(" ")
    if open_counts["p"]:
        fragments.append(_unescape_html(page[position:]))
    return "".join(fragments)


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's integer conversion limit.
        return text
