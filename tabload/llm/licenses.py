"""Licence notices in whole texts, misspelt ones included.

Phrases are found by their exact words. Longer notices may hold a few errors: a
notice with at most ``k`` errors keeps one of its ``k + 1`` pieces intact, so only
places around an exact piece are given to the bounded-error matcher.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabload.llm.words import NOT_ALPHANUMERIC, Words, chunks

#: Phrases found by their exact words, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices found with up to ``errors`` wrong, missing or added letters.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "creative commons attribution": "cc-by",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
}


class _Notice:
    def __init__(self, text: str, label: str, errors: int):
        self.text, self.label, self.errors = text.encode(), label, errors
        self.pattern = regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(self.text, literal_spaces=True), errors))
        cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
        self.seeds = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    def find(self, data: bytes) -> set[tuple[int, int, int]]:
        """Start, end and errors of every match in ``data``, none of which crosses a line end."""
        found = set()
        for offset, seed in self.seeds:
            at = data.find(seed)
            while at >= 0:
                start, stop = max(0, at - offset - self.errors), at - offset + len(self.text) + self.errors
                start = max(start, data.rfind(b"\n", start, at) + 1)
                line_end = data.find(b"\n", at, stop)
                if m := self.pattern.search(data, start, stop if line_end < 0 else line_end):
                    found.add((m.start(), m.end(), sum(m.fuzzy_counts)))
                at = data.find(seed, at + 1)
        return found


def _plain(words: Words) -> tuple[bytes, np.ndarray]:
    """All words with one blank before each and a line end before each text, and where each word starts."""
    lengths = words.ends - words.starts
    starts = np.cumsum(lengths + 1) - lengths
    out = np.full(int((lengths + 1).sum()), 32, np.uint8)
    inside = np.repeat(words.starts - starts, lengths + 1) + np.arange(len(out))
    gap = np.zeros(len(out), dtype=bool)
    gap[starts - 1] = True
    out[~gap] = np.frombuffer(words.data, np.uint8)[inside[~gap]]
    firsts = words.first[:-1][np.diff(words.first) > 0]
    out[starts[firsts] - 1] = 10
    return out.tobytes(), starts


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, errors: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find licence phrases and notices in every text, with A-Z lower-cased.

    Words are runs of letters, digits and non-ASCII characters. Returns one row
    per input row: ``doc_id``, ``n_words``; ``n_base``, ``first_word`` and
    ``last_word``, the number of phrase places and their smallest and largest
    start, counted in words from 0 (null without any); ``base_labels`` and
    ``labels``, the sorted labels of the phrases, and of phrases and notices;
    ``score``, 1 for an exact place and less for each error; and ``matches``, the
    notices found with ``label``, ``first_word``, ``last_word`` and ``errors``.

    A null text counts as empty. Texts without a licence get empty labels and
    the score 0. Other columns are ignored.
    """
    match = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("matches", pa.list_(match))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = [(Words(pa.array([p]), NOT_ALPHANUMERIC).hashes, label) for p, label in phrases.items()]
        fuzzy = [_Notice(text, label, errors) for text, label in notices.items()]
        for batch in chunks(batches, "text"):
            words = Words(batch["text"], NOT_ALPHANUMERIC)
            places: dict[int, list[tuple[int, str]]] = {}
            for hashes, label in exact:
                at = np.flatnonzero(words.hashes[: max(len(words.hashes) - len(hashes) + 1, 0)] == hashes[0])
                for k, h in enumerate(hashes[1:], 1):
                    at = at[words.hashes[at + k] == h]
                doc = np.searchsorted(words.first, at, side="right") - 1
                for d, i in zip(doc.tolist(), at.tolist(), strict=True):
                    if i + len(hashes) <= words.first[d + 1]:
                        places.setdefault(d, []).append((i - int(words.first[d]), label))
            close: dict[int, list[dict]] = {}
            plain, starts = _plain(words)
            for notice in fuzzy:
                for a, b, n in notice.find(plain):
                    i, j = (int(x) for x in np.searchsorted(starts, [a, b - 1], side="right") - 1)
                    i = max(i, 0)
                    d = int(np.searchsorted(words.first, j, side="right") - 1)
                    if i >= words.first[d]:
                        close.setdefault(d, []).append({"label": notice.label, "first_word": i - int(words.first[d]), "last_word": j - int(words.first[d]), "errors": n, "score": 1 - n / len(notice.text)})
            rows = []
            for d, (key, n) in enumerate(zip(batch["doc_id"].to_pylist(), np.diff(words.first).tolist(), strict=True)):
                found, near = places.get(d, []), close.get(d, [])
                at, base = [i for i, _ in found], {label for _, label in found}
                rows.append({
                    "doc_id": key, "n_words": n, "n_base": len(found), "first_word": min(at, default=None), "last_word": max(at, default=None),
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {x["label"] for x in near})),
                    "score": max([1.0 if found else 0.0, *(x["score"] for x in near)]), "matches": sorted(near, key=lambda x: (x["first_word"], x["label"], x["last_word"])),
                })
            yield pa.RecordBatch.from_pylist(rows, schema)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, matches array<struct<label: string, first_word: long, last_word: long, errors: int>>")
