"""Links of crawled HTML pages, as adjacency rows."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The five parts of an address: scheme, authority, path, query, fragment.
_PARTS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.DOTALL)
_WEB = ("http", "https")


def _without_dots(path: str) -> str:
    """``path`` with its ``.`` and ``..`` segments carried out."""
    kept: list[str] = []
    segments = path.split("/")
    for i, segment in enumerate(segments):
        last = i == len(segments) - 1
        if segment == "..":
            if len(kept) > 1:
                kept.pop()
            if last:
                kept.append("")
        elif segment == ".":
            if last:
                kept.append("")
        else:
            kept.append(segment)
    return "/".join(kept)


def resolve(base: str, link: str) -> str | None:
    """The web address that ``link`` means on page ``base``, without its fragment.

    Resolved as RFC 3986 says; nothing else is normalised.  None for addresses
    that are not http or https.
    """
    scheme, host, path, query, _ = _PARTS.fullmatch(link).groups()
    own_scheme, own_host, own_path, own_query, _ = _PARTS.fullmatch(base).groups()
    if scheme is None:
        scheme = own_scheme
        if host is None:
            host = own_host
            if not path:
                path, query = own_path, own_query if query is None else query
            elif not path.startswith("/"):
                folder = "/" if own_host is not None and not own_path else own_path[: own_path.rfind("/") + 1]
                path = _without_dots(folder + path)
            else:
                path = _without_dots(path)
        else:
            path = _without_dots(path)
    else:
        path = _without_dots(path)
    if scheme is None or scheme.lower() not in _WEB:
        return None
    return f"{scheme}:" + ("" if host is None else f"//{host}") + path + ("" if query is None else f"?{query}")


class _Anchors(HTMLParser):
    """Collects the ``href`` of every ``<a>``; comments, scripts and styles hold none."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            href = next((value for name, value in attrs if name == "href"), None)
            if href is not None:
                self.found.append(href)


def links_of(url: str, html: str) -> list[str]:
    """Addresses of all links of a page, in order, repeats included."""
    parser = _Anchors()
    parser.feed(html)
    parser.close()
    resolved = (resolve(url, href.strip()) for href in parser.found)
    return [address for address in resolved if address is not None]


def html_adjacency(pages: DataFrame) -> DataFrame:
    """``page, links`` of crawled pages ``(page_id, url, html)``.

    A page is named by its address without the fragment.  Of several rows with
    one name, the one with the greatest ``page_id`` counts.  Rows without an
    address or text are skipped.
    """
    rows = pages.where("url is not null and html is not null")
    named = rows.select(F.substring_index("url", "#", 1).alias("page"), "page_id", "html")
    newest = named.groupBy("page").agg(F.max("page_id").alias("page_id"))  # without the texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [links_of(*row) for row in zip(batch.column("page").to_pylist(), batch.column("html").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page"), batch.column("page_id"), pa.array(links, pa.list_(pa.string()))], names=["page", "page_id", "links"]
            )

    parsed = named.mapInArrow(run, "page string, page_id long, links array<string>")
    both = parsed.join(newest, ["page", "page_id"])
    return both.groupBy("page").agg(F.max("links").alias("links"))  # a row may be there twice
