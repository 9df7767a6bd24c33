"""Language of each document, also where languages change inside the text.

Every word gets a score per language from its letter triples; languages that don't
write in the word's script are out.  Viterbi then finds the best labelling of all
words when each change of language costs a fixed penalty, so one odd word doesn't
count as a change but a foreign passage does.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.llm.words import WORDS_REMEMBERED, slices, text_bytes

WORD = re.compile(r"[^\W\d_]+")
TRIPLES = 1 << 15
SCRIPTS = 1 << 6
STEP = 32
OUT = np.float32(-1e30)
FOREIGN_SCRIPT = np.float32(-50)
#: First code point of each range and the script of its letters.
RANGES = [(0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"),
          (0x900, "devanagari"), (0x980, "bengali"), (0xA00, "indic"), (0xE00, "thai"), (0xE80, "southeast_asian"),
          (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1E00, "latin"),
          (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xF900, "han"),
          (0xFB50, "arabic"), (0xFF00, "other"), (0x20000, "han"), (0x30000, "other")]
STARTS = np.array([start for start, _ in RANGES])
SCRIPT_NUMBER = {name: i for i, name in enumerate(dict.fromkeys(name for _, name in RANGES))}
NUMBERS = np.array([SCRIPT_NUMBER[name] for _, name in RANGES])


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a list of words: the hashed letter triples with the word's ends, where
    each word's triples begin, and each word's script."""
    points = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "replace"), np.uint32)
    hashed = (points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA6B)
              ^ points[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F) >> np.uint32(17)
    begin = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])[:-1])).astype(np.int64)
    scripts = NUMBERS[np.searchsorted(STARTS, points[begin + 1], side="right") - 1]
    # A triple around the space between two words belongs to neither.
    return np.delete(hashed, begin[1:] - 1).astype(np.int64), begin - np.arange(len(begin)), scripts


def _letters(text: bytes) -> list[str]:
    found = WORD.findall(unicodedata.normalize("NFC", text.decode("utf-8", "replace")).lower())
    return found if all(map(str.isalpha, found)) else [w for w in found if any(map(str.isalpha, w))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = text_bytes(batch.column("text")), batch.column("lang").to_pylist()
        for i, j in slices(texts):
            for lang in set(langs[i:j]):
                words = [w for text, x in zip(texts[i:j], langs[i:j]) if x == lang for w in _letters(text)]
                if words:
                    triples, _, scripts = features(words)
                    total = counts.setdefault(lang, np.zeros(TRIPLES + SCRIPTS, np.int64))
                    total += np.bincount(np.concatenate((triples, scripts + TRIPLES)), minlength=TRIPLES + SCRIPTS)
    for lang, total in counts.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])],
                                         ["lang", "feature", "n"])


class LanguageModel:
    """Log probabilities of letter triples per language, and the scripts each uses."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        self.languages = sorted({r[0] for r in rows})
        number = {lang: i for i, lang in enumerate(self.languages)}
        counts = np.zeros((len(number), TRIPLES + SCRIPTS))
        for lang, feature, n in rows:
            counts[number[lang], feature] = n
        triples, scripts = counts[:, :TRIPLES] + 0.5, counts[:, TRIPLES:]
        self.logs = np.log(triples / triples.sum(axis=1, keepdims=True)).T.astype(np.float32)
        used = scripts >= 0.01 * scripts.sum(axis=1, keepdims=True)
        self.barred = np.where(used | ~used.any(axis=0), np.float32(0), FOREIGN_SCRIPT).T
        self.unwritten = ~used.any(axis=0)

    def scores(self, words: list[str]) -> np.ndarray:
        triples, begin, scripts = features(words)
        out = np.add.reduceat(self.logs[triples], begin, axis=0) + self.barred[scripts]
        out[self.unwritten[scripts]] = 0
        return out - out.max(axis=1, keepdims=True)


class WordScores(dict):
    """Row numbers of words in a growing table of scores."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.new = model, []
        self.table = np.zeros((0, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        value = self[word] = len(self.table) + len(self.new)
        self.new.append(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        if not self.model.languages:
            return np.zeros((len(words), 0), np.float32)
        if len(self) > WORDS_REMEMBERED:
            self.clear()
            self.table = self.table[:0]
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            self.table = np.concatenate((self.table, self.model.scores(self.new)))
            self.new = []
        return self.table[rows]


def best_labels(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The best language number of every word.  ``scores`` holds the words of several
    texts one after the other, ``sizes`` the words of each text.

    Texts are cut into steps of equal length.  For each step the best score
    from every first to every last language is found for all steps at once; then the
    steps of each text are chained, and last the labels inside the steps are read back.
    """
    languages = scores.shape[1]
    steps = -(-sizes // STEP)
    first_step = np.cumsum(steps) - steps
    count = int(steps.sum())
    place = np.repeat(first_step * STEP - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(scores))
    padded = np.zeros((count * STEP, languages), np.float32)
    padded[place] = scores
    padded = padded.reshape(count, STEP, languages)
    cost = np.float32(penalty)
    across = np.where(np.eye(languages, dtype=bool), np.float32(0), OUT)[None].repeat(count, axis=0)
    for t in range(STEP):
        across = np.maximum(across, across.max(axis=2, keepdims=True) - cost) + padded[:, t, None, :]
    reached = np.zeros((count, languages), np.float32)
    at_end = np.zeros((len(sizes), languages), np.float32)
    longest = int(steps.max(initial=0))
    for k in range(longest):
        texts = np.flatnonzero(steps > k)
        step = first_step[texts] + k
        reached[step] = at_end[texts]
        at_end[texts] = (at_end[texts][:, :, None] + across[step]).max(axis=1)
    entry, leave, state = np.zeros(count, np.int64), np.zeros(count, np.int64), at_end.argmax(axis=1)
    for k in range(longest - 1, -1, -1):
        texts = np.flatnonzero(steps > k)
        step = first_step[texts] + k
        leave[step] = state[texts]
        entry[step] = state[texts] = (reached[step] + across[step, :, state[texts]]).argmax(axis=1)
    now = np.where(np.arange(languages) == entry[:, None], np.float32(0), OUT)
    top, stays = np.zeros((STEP, count), np.int64), np.zeros((STEP, count, languages), bool)
    for t in range(STEP):
        top[t] = now.argmax(axis=1)
        changed = now.max(axis=1, keepdims=True) - cost
        stays[t] = now >= changed
        now = np.maximum(now, changed) + padded[:, t]
    labels, rows = np.zeros((count, STEP), np.int64), np.arange(count)
    for t in range(STEP - 1, -1, -1):
        labels[:, t] = leave
        leave = np.where(stays[t][rows, leave], leave, top[t])
    return labels.reshape(-1)[place]


def _predict(model, penalty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        names, cache = np.array([*known.languages, "und"]), WordScores(known)
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for i, j in slices(texts):
                words = [_letters(text) for text in texts[i:j]]
                sizes = np.array([len(w) for w in words])
                scores = np.concatenate([cache.of(w) for w in words])
                labels = best_labels(scores, sizes, penalty) if len(known.languages) else np.zeros(len(scores), np.int64)
                letters = np.fromiter((len(x) for w in words for x in w), np.float64, len(scores))
                text = np.repeat(np.arange(j - i), sizes)
                width = len(names)
                share = np.bincount(text * width + labels, letters, (j - i) * width).reshape(-1, width)
                best = np.where((sizes > 0) & (len(known.languages) > 0), share.argmax(axis=1), width - 1)
                sure = share.max(axis=1) / np.maximum(share.sum(axis=1), 1)
                begins = np.flatnonzero(np.concatenate(([True], (labels[1:] != labels[:-1]) | (text[1:] != text[:-1]))) if len(text) else [])
                spans = pa.StructArray.from_arrays([
                    pa.array(names[labels[begins]].tolist(), pa.string()),
                    pa.array(np.diff(np.append(begins, len(text))), pa.int64())], ["lang", "words"])
                ends = np.concatenate(([0], np.cumsum(np.bincount(text[begins], minlength=j - i)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *[batch.column(c).slice(i, j - i) for c in range(len(batch.columns))],
                    pa.array(names[best].tolist(), pa.string()), pa.array(np.where(best < width - 1, sure, 0.0)),
                    pa.ListArray.from_arrays(ends, spans)], [*batch.schema.names, "lang_pred", "score", "spans"])
    return run


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Counts letter triples of all rows (``text``, ``lang``); rows without either are
    left out.  The driver gets one count per language and hashed triple at most."""
    rows = (labelled.where("lang is not null and text is not null").select(F.col("lang").cast("string").alias("lang"), "text")
            .mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")))
    return LanguageModel([tuple(r) for r in rows.collect()])


def identify_languages(docs: DataFrame, labelled: DataFrame, penalty: float = 12.0) -> DataFrame:
    """Adds the language of each text to the rows of ``docs``.

    ``docs`` needs ``text``; its other columns stay and are not looked at.  New columns
    replace old ones of the same name: ``lang_pred`` (the learned language with
    most letters, ``und`` for null texts and texts without a letter), ``score``
    (that language's share of the letters, 0 for ``und``) and ``spans`` (runs of words
    in one language: ``lang``, ``words``).  ``penalty`` is what a change of language costs, in
    units of log probability.
    """
    new = ["lang_pred", "score", "spans"]
    docs = docs.drop(*new)
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(labelled))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(_predict(model, penalty),
                           f"{fields}, lang_pred string, score double, spans array<struct<lang string, words long>>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside
    the held-out quarter (by the checksum of their ids)."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
