"""Language identification for whole texts, with labelled spans for mixed-language text.

A model holds, per language, log-probabilities of hashed letter bigrams, trigrams and
four-grams, and which scripts the language is written in. Prediction works word by word:

1. the script range of a word's first letter narrows the candidate languages;
2. the word's n-grams give a score for each language;
3. a Viterbi pass over the words, with a penalty for every switch of language, finds the
   best labelling. Runs of one label are the spans; the label covering most letters is the
   document's language.

Training uses a bounded sample of labelled documents (``docs_per_language``), whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
BUCKETS = 1 << 16
ORDERS = (2, 3, 4)
#: First code points of the ranges that tell scripts apart: Latin, Greek, Cyrillic,
#: Armenian, Hebrew, Arabic, Indic and south-east Asian, Georgian, Hangul letters, other,
#: Latin additions, Greek additions, other, kana, Han, Hangul syllables, other.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x10A0, 0x1100, 0x1200, 0x1E00,
                          0x1F00, 0x2000, 0x3040, 0x3100, 0xAC00, 0xD7B0], dtype=np.uint32)
SCRIPT_OF_RANGE = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 1, 9, 10, 11, 8, 9])
N_SCRIPTS = 12
#: Subtracted from a word's score for languages not written in the word's script.
OFF_SCRIPT = 20.0
#: Letters handled at once, so memory stays bounded for texts of any length.
SLICE = 1 << 17

_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    global _letters
    if _letters is None:
        # Up to the last assigned ideograph; what lies beyond takes the last entry, which is no letter.
        _letters = np.append(np.fromiter((chr(i).isalpha() for i in range(0x323B0)), bool, 0x323B0), False)
    return _letters


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: log-probability per (n-gram bucket, language); ``scripts``: what a word of
    a script adds to each language's score."""

    languages: tuple[str, ...]
    scores: np.ndarray
    scripts: np.ndarray


def _slices(text: str) -> Iterator[tuple[int, str]]:
    """The text in slices that end at white space where there is any."""
    start = 0
    while start < len(text):
        end = min(len(text), start + SLICE)
        if end < len(text):
            cut = max(text.rfind(" ", start + SLICE // 2, end), text.rfind("\n", start + SLICE // 2, end))
            end = cut + 1 if cut > 0 else end
        yield start, text[start:end]
        start = end


def _grams(text: str) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Code points with non-letters blanked, the n-gram buckets that start at each position,
    and the first and end positions of the words. Position 0 is a blank before the text."""
    low = text.lower()
    if len(low) != len(text):  # a few capitals have two-letter small forms
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    points = np.frombuffer((" " + low).encode("utf-32-le", "replace"), dtype=np.uint32)
    table = _letter_table()
    letter = table[np.minimum(points, len(table) - 1)]
    points = np.where(letter, points, np.uint32(32))
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    if len(ends) < len(starts):
        ends = np.append(ends, len(points))
    padded = np.concatenate([points, np.full(max(ORDERS), 32, np.uint32)])
    rolling, grams = padded[: len(points)].astype(np.uint32), []
    for n in range(2, max(ORDERS) + 1):
        rolling = rolling * np.uint32(0x9E3779B1) + padded[n - 1: n - 1 + len(points)]
        if n in ORDERS:
            mixed = rolling * np.uint32(0x85EBCA6B)
            grams.append((mixed >> np.uint32(16)).astype(np.int64) + ORDERS.index(n) * BUCKETS)
    return points, grams, starts, ends


def _scripts(points: np.ndarray) -> np.ndarray:
    return SCRIPT_OF_RANGE[np.searchsorted(SCRIPT_STARTS, points, side="right") - 1]


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    grams: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            total = grams.setdefault(lang, np.zeros(len(ORDERS) * BUCKETS, np.int64))
            words = scripts.setdefault(lang, np.zeros(N_SCRIPTS, np.int64))
            for _, part in _slices(text):
                points, found, starts, ends = _grams(part)
                inside = np.zeros(len(points) + 1, np.int8)
                inside[starts - 1] += 1
                np.subtract.at(inside, ends, 1)
                used = np.cumsum(inside[:-1]) > 0
                for g in found:
                    total += np.bincount(g[used], minlength=len(total))
                words += np.bincount(_scripts(points[starts]), minlength=N_SCRIPTS)
    if grams:
        yield pd.DataFrame({"lang": list(grams), "grams": [grams[k].astype("<i8").tobytes() for k in grams],
                            "scripts": [scripts[k].astype("<i8").tobytes() for k in grams]})


def _added_up(parts: pd.DataFrame) -> pd.DataFrame:
    """The counts of one language from all tasks."""
    sums = {c: [sum(np.frombuffer(p, "<i8") for p in parts[c]).astype("<i8").tobytes()] for c in ("grams", "scripts")}
    return pd.DataFrame({"lang": parts["lang"].iloc[:1].tolist(), **sums})


def train(labelled: DataFrame, docs_per_language: int = 1500, tasks: int = 12) -> LanguageModel:
    """A model from ``labelled`` (text, lang; optionally doc_id, which only picks the sample).

    About ``docs_per_language`` whole documents per language are used, chosen by a hash, so
    the sample and what reaches the driver are bounded whatever the corpus. Rows with a null
    text or language are ignored; without any usable row the model knows no language and
    every text is undetermined.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((len(ORDERS) * BUCKETS, 0), np.float32), np.zeros((N_SCRIPTS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))])
    by = [c for c in ("doc_id",) if c in labelled.columns] or ["text"]
    chance = F.pmod(F.xxhash64(*by, F.lit("language sample")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    sample = known.where(chance < F.element_at(share, F.col("lang"))).select("lang", "text")
    schema = "lang string, grams binary, scripts binary"
    counts = sample.repartition(tasks).mapInPandas(_counts, schema).groupBy("lang").applyInPandas(_added_up, schema)
    grams = {k: np.zeros(len(ORDERS) * BUCKETS) for k in sizes}
    scripts = {k: np.zeros(N_SCRIPTS) for k in sizes}
    for p in counts.toLocalIterator():
        grams[p["lang"]] += np.frombuffer(p["grams"], "<i8")
        scripts[p["lang"]] += np.frombuffer(p["scripts"], "<i8")
    languages = tuple(sorted(k for k in sizes if scripts[k].sum()))
    scores = np.zeros((len(ORDERS) * BUCKETS, len(languages)), np.float32)
    off = np.zeros((N_SCRIPTS, len(languages)), np.float32)
    for i, k in enumerate(languages):
        for o in range(len(ORDERS)):
            part = grams[k][o * BUCKETS: (o + 1) * BUCKETS] + 0.1
            scores[o * BUCKETS: (o + 1) * BUCKETS, i] = np.log(part / part.sum()) / len(ORDERS)
        off[:, i] = np.where(scripts[k] >= 0.01 * scripts[k].sum(), 0, -OFF_SCRIPT)
    off[(off < 0).all(axis=1)] = 0  # a script that no language uses narrows nothing
    return LanguageModel(languages, scores, off)


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels, one per row of ``scores``, with the largest sum of scores less
    ``penalty`` for every change of label.

    The best constant labelling is optimal when no stretch of rows gains more than half a
    penalty by any other label, as two stretches need one change at least; this is tested
    first, for all rows at once.
    """
    best = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, best: best + 1], axis=0, dtype=np.float64)
    before = np.minimum.accumulate(np.vstack([np.zeros((1, scores.shape[1])), gain[:-1]]), axis=0)
    if (gain - before).max() <= penalty / 2:
        return np.full(len(scores), best)
    value, came = scores[0].astype(float).tolist(), []
    for row in scores[1:].tolist():
        top = max(value)
        at, switched = value.index(top), top - penalty
        came.append([i if v >= switched else at for i, v in enumerate(value)])
        value = [max(v, switched) + s for v, s in zip(value, row)]
    path = [value.index(max(value))]
    for back in reversed(came):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def spans(text: str | None, model: LanguageModel, penalty: float) -> list[tuple[int, int, int, int]]:
    """Runs of one language in ``text``: (language index, first character, end, letters)."""
    found, firsts, ends_, lengths = [], [], [], []
    for offset, part in _slices(text or ""):
        points, grams, starts, ends = _grams(part)
        if not len(starts):
            continue
        total = model.scores[grams[0]]
        for g in grams[1:]:
            total += model.scores[g]
        sums = np.concatenate([np.zeros((1, total.shape[1])), np.cumsum(total, axis=0, dtype=np.float64)])
        found.append(sums[ends] - sums[starts - 1] + model.scripts[_scripts(points[starts])])
        firsts.append(starts - 1 + offset)
        ends_.append(ends - 1 + offset)
        lengths.append(ends - starts)
    if not found or not model.languages:
        return []
    first, end, length = np.concatenate(firsts), np.concatenate(ends_), np.concatenate(lengths)
    path = viterbi(np.concatenate(found), penalty)
    runs = np.concatenate([[0], np.flatnonzero(path[1:] != path[:-1]) + 1, [len(path)]])
    return [(int(path[a]), int(first[a]), int(end[b - 1]), int(length[a:b].sum())) for a, b in zip(runs, runs[1:])]


SPANS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                      T.StructField("spans", T.ArrayType(T.StructType([
                          T.StructField("lang", T.StringType()), T.StructField("start", T.LongType()),
                          T.StructField("end", T.LongType())])))])


def language_column(spark: SparkSession, model: LanguageModel, text: str = "text", penalty: float = 15.0):
    """A struct column: ``lang_pred``, ``score`` (the share of letters in that language) and
    ``spans`` (lang, start, end as character positions). Null texts and texts without a
    letter give ``und``, 0.0 and no spans."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(SPANS)
    def identify(texts: pd.Series) -> pd.DataFrame:
        m, rows = shared.value, []
        for t in texts:
            runs = spans(t, m, penalty)
            if not runs:
                rows.append((UNDETERMINED, 0.0, []))
                continue
            letters = np.bincount([r[0] for r in runs], weights=[r[3] for r in runs], minlength=len(m.languages))
            top = int(letters.argmax())
            rows.append((m.languages[top], float(letters[top] / letters.sum()),
                         [{"lang": m.languages[k], "start": a, "end": b} for k, a, b, _ in runs]))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "spans"])

    return identify(F.col(text))


def identify_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel, penalty: float = 15.0) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row of ``docs`` (doc_id, text).

    Repeated rows are answered each for itself, an empty table gives an empty result, and
    further columns of ``docs`` are ignored whatever their names.
    """
    found = docs.select("doc_id", language_column(spark, model, penalty=penalty).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score", "found.spans")


def known_language(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text is in a language that the
    labelled rows among them teach. Texts that are null or have no letter go."""
    model = train(docs)
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       language_column(spark, model).getField("lang_pred").alias("lang_pred"))
    return kept.where(F.col("lang_pred") != UNDETERMINED).select("row.*")
