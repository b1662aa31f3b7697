"""Language of whole texts, and of the spans of texts that mix languages.

Each word is scored for every language by its letter trigrams. Words in a script
that a language does not use rule that language out. A Viterbi search over the
words, with a penalty for switching, then labels spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabload.llm.storage import SharedTables
from tabload.llm.words import NOT_LETTER, Words, chunks

UNKNOWN = "und"

#: Trigrams share counters by a hash of this many bits, which bounds the model's size.
TRIGRAM_BITS = 17

#: A language uses a script if at least this share of its words is written in it.
SCRIPT_SHARE = 0.001

#: What a word in a script foreign to a language costs that language.
FOREIGN_SCRIPT = 50.0

#: First UTF-8 byte of each range of scripts: Latin, Greek, Cyrillic, Hebrew and
#: Arabic, Indic and neighbours, symbols, East Asian.
SCRIPT_STARTS = (0x41, 0xCD, 0xD0, 0xD6, 0xE0, 0xE2, 0xE3)
_SCRIPTS = np.searchsorted(SCRIPT_STARTS, np.arange(256), side="right").astype(np.int8)
_SCRIPTS[0x80:0xC0] = 0


@dataclass
class LanguageModel:
    """``scores`` holds a log-probability for each trigram bucket and language; ``scripts`` which scripts each uses."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _trigrams(words: Words) -> np.ndarray:
    """The bucket of the trigram around every byte, 0 outside of words; words end in a blank."""
    letters = np.frombuffer(words.data.translate(bytes(0 if gap else i for i, gap in enumerate(NOT_LETTER))), np.uint8)
    around = np.concatenate([[0], letters, [0]]).astype(np.uint32)
    before, after = around[:-2].copy(), around[2:].copy()
    before[words.starts] = 0
    after[words.ends - 1] = 0
    code = (before << np.uint32(16) | around[1:-1] << np.uint32(8) | after) * np.uint32(2654435761)
    bucket = code >> np.uint32(32 - TRIGRAM_BITS)
    bucket[letters == 0] = 0
    return bucket.astype(np.int64)


def _word_scripts(words: Words) -> np.ndarray:
    return np.maximum.reduceat(_SCRIPTS[np.frombuffer(words.data, np.uint8)], words.starts)


def learn_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count letter trigrams and scripts by language over all rows that have a text and a language."""
    width = 1 << TRIGRAM_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in chunks(batches, "text"):
            for language in batch["lang"].unique().to_pylist():
                words = Words(batch.filter(pa.compute.equal(batch["lang"], language))["text"], NOT_LETTER)
                if len(words.starts):
                    total = totals.setdefault(language, np.zeros(width + len(SCRIPT_STARTS) + 1, np.int64))
                    total[:width] += np.bincount(_trigrams(words), minlength=width)
                    total[width:] += np.bincount(_word_scripts(words), minlength=len(SCRIPT_STARTS) + 1)
        for language, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at.astype(np.int32)), pa.array(total[at])], names=["lang", "bucket", "n"])

    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    tables = SharedTables(docs.sparkSession)
    sums = tables.save(rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    got = sums.toArrow()
    tables.free(sums)
    languages = sorted(set(got["lang"].to_pylist()))
    counts = np.zeros((width + len(SCRIPT_STARTS) + 1, len(languages)))
    counts[got["bucket"].to_numpy(), np.searchsorted(languages, got["lang"].to_pylist())] = got["n"].to_numpy()
    trigrams, scripts = counts[:width], counts[width:]
    trigrams[0] = 0
    scores = np.log((trigrams + 0.5) / (trigrams.sum(axis=0) + 0.5 * width))
    scores[0] = 0
    return LanguageModel(languages, scores.astype(np.float32), scripts >= SCRIPT_SHARE * scripts.sum(axis=0))


def _best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the path with the highest sum of scores less ``penalty`` per switch."""
    total = scores.sum(axis=0)
    best = int(total.argmax())
    ahead = np.cumsum(scores - scores[:, best : best + 1], axis=0)
    if (ahead - np.minimum(np.minimum.accumulate(ahead, axis=0), 0)).max() <= penalty:
        return np.full(len(scores), best)  # no stretch of words gains enough to pay for a switch
    switch = penalty * (1 - np.eye(scores.shape[1]))
    came_from = np.zeros(scores.shape, np.int16)
    state = np.zeros(scores.shape[1])
    for i, row in enumerate(scores):
        options = state - switch
        came_from[i] = options.argmax(axis=1)
        state = options.max(axis=1) + row
    path = np.zeros(len(scores), np.int64)
    path[-1] = state.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came_from[i, path[i]]
    return path


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 25.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Label every text with its main language and with spans of one language each.

    Returns one row per input row: ``doc_id``; ``language``, the one with most
    words; ``score``, its share of the words; and ``spans``, an array of
    (``first_word``, ``n_words``, ``language``) over runs of letters. Texts that
    are null or have no letter get ``und``, the score 0 and no spans. Ties go to
    the language first in order. Other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("language", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in chunks(batches, "text"):
            words = Words(batch["text"], NOT_LETTER)
            languages, shares, spans = [], [], []
            if len(words.starts):
                scores = np.add.reduceat(model.scores[_trigrams(words)], words.starts, axis=0).astype(np.float64)
                used = model.scripts[_word_scripts(words)]
                scores -= FOREIGN_SCRIPT * (~used & used.any(axis=1, keepdims=True))
            for text, a, b in zip(batch["text"].to_pylist(), words.first, words.first[1:], strict=False):
                if a == b or not model.languages or not any(map(str.isalpha, text)):
                    languages.append(UNKNOWN), shares.append(0.0), spans.append([])
                    continue
                path = _best_path(scores[a:b], penalty)
                counts = np.bincount(path)
                languages.append(model.languages[counts.argmax()])
                shares.append(counts.max() / len(path))
                cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
                spans.append([{"first_word": x, "n_words": y - x, "language": model.languages[path[x]]} for x, y in zip(cuts, cuts[1:], strict=False)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, pa.list_(span))], names=["doc_id", "language", "score", "spans"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(label, "doc_id long, language string, score double, spans array<struct<first_word: long, n_words: long, language: string>>")
