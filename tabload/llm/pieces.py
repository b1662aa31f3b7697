"""SentencePiece encoding and decoding of whole texts by a weighted transducer.

A model of merge rules becomes a transducer that reads characters and writes
pieces. Its state is the piece written last. An arc to the next piece weighs
nothing if the merge rules would leave the two pieces side by side, and infinitely
much if they would merge across the border; a character without a piece is written
as its bytes. Composed with a text, exactly one path has a finite weight, and it
spells what the merge rules produce.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabload.llm.words import chunks

BLANK = "▁"

#: Words that a worker remembers, and borders between pieces; beyond that it computes them again.
WORDS = 300_000
BORDERS = 2_000_000

#: Longer words go through the transducer one by one.
LONG_WORD = 64

_CHARACTER_BITS = 21


class PieceTransducer:
    """Compiled from a model's pieces by id (None for ids that are no text), their scores and its first byte piece.

    Its arcs are kept as sorted arrays of (node, character) keys, so that all new words of
    a batch move through it together.
    """

    def __init__(self, names: list[str | None], scores: dict[str, float], first_byte: int):
        self.names, self.scores, self.first_byte = names, scores, first_byte
        self.ids = {p: i for i, p in enumerate(names) if p is not None}
        self.shorter = {p: next(p[:i] for i in range(len(p) - 1, 0, -1) if i == 1 or p[:i] in self.ids) for p in self.ids if len(p) > 1}
        self.longest = max(map(len, self.ids))
        nodes = {"": 0}
        for piece in self.ids:
            for i in range(1, len(piece) + 1):
                nodes.setdefault(piece[:i], len(nodes))
        arcs = sorted((nodes[p[:-1]] << _CHARACTER_BITS | ord(p[-1]), node) for p, node in nodes.items() if p)
        self.arcs, self.arc_ends = (np.array(x, np.int64) for x in zip(*arcs, strict=True))
        self.accepts = np.array([self.ids.get(p, -1) for p in nodes], np.int64)
        self.sizes = np.array([len(p or "") for p in names], np.int64)
        text = [b"" if p is None else p.replace(BLANK, " ").encode() for p in names]
        self.surface = [bytes([i - first_byte]) if 0 <= i - first_byte < 256 else t for i, t in enumerate(text)]
        # Nothing merges across the start of a blank, or with a character that no piece has.
        known = re.escape("".join(sorted(set("".join(self.ids)) - {BLANK})))
        self.split = re.compile(f"{BLANK}+[{known}]*|[{known}]+|.", re.S)
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, bytes] = {}
        self.borders, self.border_open = np.zeros(1, np.int64) - 1, np.zeros(1, bool)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "borders", "border_open")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _apart(self, left: str, right: str) -> bool:
        """Whether the merge rules, applied to both pieces' letters, end with just these two pieces."""
        parts = list(left + right)
        ranks = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (best := max(ranks)) > -np.inf:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            for j in (i - 1, i):
                if 0 <= j < len(ranks):
                    ranks[j] = self.scores.get(parts[j] + parts[j + 1], -np.inf)
        return parts == [left, right]

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The same for many pairs of piece ids."""
        keys = left * len(self.names) + right
        at = np.searchsorted(self.borders, keys).clip(max=len(self.borders) - 1)
        new = np.unique(keys[self.borders[at] != keys])
        if len(new):
            found = [self._apart(self.names[k // len(self.names)], self.names[k % len(self.names)]) for k in new.tolist()]
            if len(self.borders) > BORDERS:
                self.borders, self.border_open = self.borders[:1], self.border_open[:1]
                return self._all_apart(left, right)
            to = np.searchsorted(self.borders, new)
            self.borders, self.border_open = np.insert(self.borders, to, new), np.insert(self.border_open, to, found)
            at = np.searchsorted(self.borders, keys)
        return self.border_open[at]

    def path(self, word: str) -> list[str]:
        """The pieces, or single unknown characters, along the one path of finite weight.

        Long pieces are tried first. A position from which no path goes on is not
        entered again, as only one path of finite weight leads to it.
        """
        out: list[str] = []
        dead, at = set(), 0
        while at < len(word):
            end = min(at + self.longest, len(word))
            while end > at + 1 and word[at:end] not in self.ids:
                end -= 1
            piece = word[at:end]
            while not piece or at + len(piece) in dead or out and not self._apart(out[-1], piece):
                if not piece:
                    # No piece fits here, so the last one must be shorter.
                    dead.add(at)
                    piece = out.pop()
                    at -= len(piece)
                piece = self.shorter.get(piece, "")
            out.append(piece)
            at += len(piece)
        return out

    def _encode_word(self, word: str) -> bytes:
        ids = [[self.ids[p]] if p in self.ids else [self.first_byte + b for b in p.encode()] for p in self.path(word)]
        return np.array(sum(ids, []), np.int32).tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The piece ids of each word, found for all words at once, one position after the other."""
        lengths = np.array([len(w) if len(w) <= LONG_WORD else 0 for w in words], np.int64)
        text = np.frombuffer("".join([w for w in words if len(w) <= LONG_WORD]).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(lengths)
        stop, offset = np.repeat(ends, lengths), np.arange(len(text)) - np.repeat(ends - lengths, lengths)
        at, node, found = np.arange(len(text)), np.zeros(len(text), np.int64), []
        for size in range(1, self.longest + 1):
            inside = at + size <= stop[at]
            at = at[inside]
            keys = node[inside] << _CHARACTER_BITS | text[at + size - 1]
            arc = np.searchsorted(self.arcs, keys).clip(max=len(self.arcs) - 1)
            known = self.arcs[arc] == keys
            at, node = at[known], self.arc_ends[arc[known]]
            piece = self.accepts[node]
            found.append(np.stack([at, piece])[:, piece >= 0])
        start, piece = np.concatenate(found, axis=1)
        order = np.argsort(offset[start], kind="stable")
        start, piece = start[order], piece[order]
        cuts = np.searchsorted(offset[start], np.arange(LONG_WORD + 1))
        last = np.full(len(text) + 1, -1)  # the piece that ends the path to each position
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            begin, here = start[a:b], piece[a:b]
            if i:
                live = last[begin] >= 0
                begin, here = begin[live], here[live]
                apart = self._all_apart(last[begin], here)
                begin, here = begin[apart], here[apart]
            last[begin + self.sizes[here]] = here
        # Words with an unknown character have no path of pieces alone.
        whole = (lengths > 0) & (last[ends] >= 0)
        word, to, steps = np.flatnonzero(whole), ends[whole], []
        while len(word):
            steps.append(np.stack([word, to, last[to]]))
            to = to - self.sizes[last[to]]
            more = to > (ends - lengths)[word]
            word, to = word[more], to[more]
        word, to, ids = np.concatenate(steps, axis=1) if steps else np.zeros((3, 0), np.int64)
        raw = ids[np.argsort(to)].astype(np.int32).tobytes()
        counts = np.bincount(word, minlength=len(words))
        cut = (4 * np.cumsum(counts)).tolist()
        return [raw[end - 4 * n : end] if n else self._encode_word(w) for w, n, end in zip(words, counts.tolist(), cut, strict=True)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [self.split.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        known = self.words
        new = [w for w in set(chain.from_iterable(words)) if w not in known]
        known.update(zip(new, self.encode_words(new), strict=True))
        out = [np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for w in words]
        for word in new[max(WORDS + len(new) - len(known), 0) :]:
            del known[word]
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")[1:]


def load_transducer(path: str | None = None) -> PieceTransducer:
    """Compile a model file; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.

    The model must be of merge rules with byte fallback and keep characters as they are;
    others raise ``ValueError``.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    if model.normalize("ﬁ  x") != f"{BLANK}ﬁ{BLANK}{BLANK}x":
        raise ValueError("the model changes characters before encoding, which this transducer does not")
    size = model.get_piece_size()
    names = [None if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i) for i in range(size)]
    scores = {p: model.get_score(i) for i, p in enumerate(names) if p is not None}
    first_byte = model.piece_to_id("<0x00>")
    # Merge rules score pieces by their rank, other models by the logarithm of a probability.
    if not model.is_byte(first_byte) or any(s != int(s) for s in scores.values()):
        raise ValueError("only models of merge rules with byte fallback can be compiled")
    return PieceTransducer(names, scores, first_byte)


def encode_texts(docs: DataFrame, transducer: PieceTransducer, id_column: str = "doc_id", text_column: str = "text", spelt: bool = False) -> DataFrame:
    """Columns ``doc_id``, ``n_pieces`` and ``pieces`` (ids) of every row; null and empty texts have none.

    With ``spelt``, ``text`` follows, decoded from the pieces as by :func:`decode_texts`.
    """
    held = docs.sparkSession.sparkContext.broadcast(transducer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            ids = held.value.encode([t or "" for t in batch["text"].to_pylist()])
            sizes = np.array([len(x) for x in ids], np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(np.concatenate(ids)))
            out = pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), lists], names=["doc_id", "n_pieces", "pieces"])
            yield out.append_column("text", pa.array([held.value.decode(x.tolist()) for x in ids], pa.string())) if spelt else out

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_pieces long, pieces array<int>" + (", text string" if spelt else ""))


def decode_texts(encoded: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Add ``text``, spelt by ``pieces``: the encoded text itself, with U+2581 as a blank and null as empty."""
    held = encoded.sparkSession.sparkContext.broadcast(transducer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch.slice(i, 200)
                texts = [held.value.decode(ids or []) for ids in part["pieces"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    rows = encoded.select("doc_id", "n_pieces", "pieces")
    return rows.mapInArrow(decode, "doc_id long, n_pieces long, pieces array<int>, text string")
