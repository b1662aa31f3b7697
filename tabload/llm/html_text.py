"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of block tags and text slots. Groups that repeat one after the
other are folded into one, which leaves few different streams per host. Aligning
these one by one gives the host's wrapper: an expression without alternatives,
made of tags, text slots and optional or repeated groups. The wrapper shows which
part of the host's pages is the article, and so which slots hold main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabload.llm.storage import SharedTables
from tabload.llm.url_filter import with_host_and_path
from tabload.llm.words import chunks

SLOT = "#"

#: Elements that flow inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())

#: Blocks that pages often leave open; the next block ends them.
OPEN_ENDED = frozenset("p li dt dd td th tr option hr meta link input h1 h2 h3 h4 h5 h6".split())

#: Elements and class or id names that hold anything but the article.
ASIDE = frozenset("head title nav header footer aside form button select menu dialog".split())
ASIDE_NAMES = re.compile(r"(?<![\w-])(?!(?:has|is|no|not|with|without)[-_])(?:[^\W_]+[-_])*(ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|header|menu|nav\w*|notice|popup|promo\w*|related|replies|share|sidebar|social|sponsor\w*|subscribe)(?![^\W_])", re.I)

#: Elements that mark the article where a host uses them.
ARTICLE = ("article", "main")

#: Elements that hold the article, whatever their names say about the page.
HOLDERS = (*ARTICLE, "body", "html")

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Longest group of tags and slots that is recognised as repeated.
GROUP = 12


def _stream(page: str) -> Iterator[tuple[str, str]]:
    """Block tags as (tag, "") and blocks of text as (``SLOT``, text), in page order."""
    text, at = [], 0
    inline: list[tuple[str, int | None]] = []  # open inline elements, and where the text of unwanted ones began
    for m in _TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        named = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4] or ""))
        aside = name not in HOLDERS and ASIDE_NAMES.search(named) is not None
        if not name or name in INLINE:
            text.append(" " if name == "br" else "")
            if m[2] and name in [n for n, _ in inline]:
                while inline:
                    opened, since = inline.pop()
                    if since is not None:
                        del text[since:]
                    if opened == name:
                        break
            elif name not in ("", "br", "img", "wbr") and not m[2]:
                inline.append((name, len(text) if aside else None))
            continue
        if block := " ".join(html.unescape("".join(text)).split()):
            yield SLOT, block
        text, inline = [], []
        if m[2]:
            if name not in OPEN_ENDED:
                yield f"/{name}", ""
        else:
            yield f"{name}.aside" if aside else name, ""
    if block := " ".join(html.unescape("".join(text) + page[at:]).split()):
        yield SLOT, block


def _balanced(group: list[str]) -> bool:
    """Whether the group closes just the elements that it opens."""
    path: list[str] = []
    for tag in group:
        if tag.startswith("/"):
            if not path or path.pop() != tag[1:]:
                return False
        elif tag != SLOT and tag.removesuffix(".aside") not in OPEN_ENDED:
            path.append(tag.removesuffix(".aside"))
    return not path


def fold(page: str) -> tuple[list[str], list[tuple[int, str]]]:
    """The page's stream with repeated groups folded, and its blocks with their slot in it."""
    tags: list[str] = []
    held: list[list[int]] = []
    blocks: list[str] = []
    for tag, text in _stream(page):
        tags.append(tag)
        held.append([len(blocks)] if tag == SLOT else [])
        if tag == SLOT:
            blocks.append(text)
        for size in range(1, min(GROUP, len(tags) // 2) + 1):
            if tags[-size:] == tags[-2 * size : -size] and _balanced(tags[-size:]):
                for first, again in zip(held[-2 * size : -size], held[-size:], strict=True):
                    first += again
                del tags[-size:], held[-size:]
                break
    slots = dict(sorted((block, slot) for slot, all_blocks in enumerate(held) for block in all_blocks))
    return tags, [(slot, blocks[i]) for i, slot in slots.items()]


def infer_wrapper(streams: list[list[str]]) -> list[tuple[str, bool]]:
    """Align folded streams one by one into tags and slots, each with whether it is optional."""
    wrapper = [(tag, False) for tag in streams[0]]
    for stream in streams[1:]:
        merged: list[tuple[str, bool]] = []
        for kind, a, b, c, d in SequenceMatcher(None, [t for t, _ in wrapper], stream, autojunk=False).get_opcodes():
            if kind == "equal":
                merged += wrapper[a:b]
            else:
                merged += [(t, True) for t, _ in wrapper[a:b]] + [(t, True) for t in stream[c:d]]
        wrapper = merged
    return wrapper


def main_slots(stream: list[str], wrapper: list[tuple[str, bool]]) -> list[bool]:
    """Whether each place of a folded stream is a slot of main text.

    Where the host's wrapper has an article element, only slots inside it count.
    """
    article = next((a for a in ARTICLE if any(tag == a for tag, _ in wrapper)), None)
    path: list[str] = []
    out = []
    for tag in stream:
        if tag.startswith("/"):
            names = [p.removesuffix(".aside") for p in path]
            if tag[1:] in names:
                del path[len(names) - 1 - names[::-1].index(tag[1:]) :]
        elif tag != SLOT and tag.removesuffix(".aside") not in OPEN_ENDED:
            path.append(tag)
        # What encloses the article cannot be an aside of it.
        inner = path[path.index(article) :] if article in path else path
        aside = any(p.endswith(".aside") or p in ASIDE for p in inner)
        out.append(tag == SLOT and not aside and (article is None or article in path or article not in stream))
    return out


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Columns ``page_id``, ``url``, ``text`` and ``n_chars`` for every page.

    ``text`` holds the blocks of the article in page order, one per line, with
    character references decoded and white space inside a block as one blank. It is
    empty for null or empty pages and pages without an article. Pages cut off in
    the middle give what they hold. Pages without a host share one wrapper.
    Other columns are ignored.
    """
    tables = SharedTables(pages.sparkSession)
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("text"))
    rows = with_host_and_path(rows).drop("path")
    block = pa.struct([("slot", pa.int32()), ("text", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            folded = [fold(page) for page in batch["text"].to_pylist()]
            streams = pa.array([" ".join(tags) for tags, _ in folded], pa.string())
            blocks = pa.array([[{"slot": s, "text": t} for s, t in found] for _, found in folded], pa.list_(block))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["host"], streams, blocks], names=["page_id", "url", "host", "stream", "blocks"])

    id_type = rows.schema["page_id"].dataType.simpleString()
    parsed = tables.save(rows.mapInArrow(parse, f"page_id {id_type}, url string, host string, stream string, blocks array<struct<slot: int, text: string>>"))

    def judge(group: pd.DataFrame) -> pd.DataFrame:
        streams = [s.split() for s in group.sort_values(["n", "stream"], ascending=[False, True])["stream"]]
        wrapper = infer_wrapper(streams)
        return pd.DataFrame({"host": group["host"].iloc[0], "stream": [" ".join(s) for s in streams], "main": [main_slots(s, wrapper) for s in streams]})

    kinds = parsed.groupBy("host", "stream").agg(F.count("*").alias("n"))
    slots = tables.save(kinds.groupBy("host").applyInPandas(judge, "host string, stream string, main array<boolean>"))
    text = F.array_join(F.transform(F.filter("blocks", lambda b: F.get("main", b["slot"])), lambda b: b["text"]), "\n")
    out = parsed.join(slots, ["host", "stream"]).select("page_id", "url", text.alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))
