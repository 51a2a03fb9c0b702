"""Phrases whose words stand together far more often than by chance, per language.

Phrases are counted in levels, from words to ``LONGEST`` words. A phrase can only be frequent if the
two shorter ones that it starts and ends with are (the Apriori rule). The steps:

1. Words are counted, and texts stored as numbers of frequent words; 0 breaks phrases: it stands
   for punctuation and rare words.
2. For each further level, the frequent phrases found so far go to all tasks as a double-array
   trie: node ``s`` leads over word ``w`` to ``base[s] + w`` if that place names ``s`` as its
   parent. All positions of a text take their next step at once, level by level. Where both
   shorter phrases are accepted, a position holds a candidate.
3. Each task counts its candidates by number; the counts of all tasks are summed, and those
   that reach the minimum are the frequent phrases of the level.
4. A phrase is scored by its weakest cut: how much more often its two parts stand together than
   they would by chance. All numbers are exact.

A trie holds at most ``NODES`` phrases. If there are more, they are dealt over several tries by
their first word, and each takes a pass of its own over the stored numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.tables import stored
from ratelens.llm.words import word_lists
from ratelens.operators.ranking import positions

LONGEST = 5
#: Phrases in one trie.
NODES = 4_000_000
#: Candidates that a task counts together.
COUNTED = 1 << 21
#: Different words that a task counts together.
COUNTED_WORDS = 300_000
#: Positions that take their steps at once.
SPAN = 1 << 19
_BREAKS = b".,;:!?\n\x0b\x0c\r"
#: A-Z in lower case; a tab is a blank, and every break a full stop.
_FOLDED = bytes(bytes(range(256)).lower().translate(bytes.maketrans(b"\t" + _BREAKS, b" " + b"." * len(_BREAKS))))
#: As before, with breaks as blanks.
_BLANKED = _FOLDED.replace(b".", b" ")


def tokens(text: bytes) -> Iterator[list[bytes]]:
    """Words and breaks (``.``) of a text."""
    # Only blanks may part words here; no other byte that bytes.split() parts at is left.
    return word_lists(text.translate(_FOLDED).replace(b".", b" . "))


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of words per language; those of the null word are of all words."""
    counts: dict[str, Counter] = {}

    def rows() -> Iterator[pd.DataFrame]:
        for lang, found in counts.items():
            words = [w.decode("utf-8", "replace") for w in found]
            yield pd.DataFrame({"lang": lang, "word": words + [None], "n": [*found.values(), found.total()]})
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            found = counts.setdefault(lang, Counter())
            for part in word_lists((text or b"").translate(_BLANKED)):
                found.update(part)
        if sum(map(len, counts.values())) > COUNTED_WORDS:
            yield from rows()
    yield from rows()


def double_array(phrases: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base, parent, end`` of a trie over ``phrases``: rows of word numbers from 1, padded with 0,
    together with all beginnings of two words or more. ``end[i]`` is the node of phrase i.
    Node 0 is the root, and the node of a single word has the word's number.
    """
    rng = np.random.default_rng(0)
    sizes = (phrases > 0).sum(axis=1)
    node = phrases[:, 0].astype(np.int64)  # how far each phrase has come
    top = n_words + 1  # all places from here on are free
    base, parent = np.zeros(top, np.int32), np.zeros(top, np.int32)

    def room(end: int) -> None:
        nonlocal base, parent
        if end > len(parent):
            more = max(end - len(parent), len(parent))
            base, parent = np.append(base, np.zeros(more, np.int32)), np.append(parent, np.full(more, -1, np.int32))

    for level in range(1, phrases.shape[1]):
        rows = np.flatnonzero(sizes == level + 1)
        rows = rows[np.argsort(node[rows], kind="stable")]
        if not len(rows):
            break
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(node[rows])) + 1, [len(rows)]])
        children = np.diff(cuts)
        for i in np.argsort(-children, kind="stable")[: int((children > 1).sum())].tolist():
            words = phrases[rows[cuts[i]: cuts[i + 1]], level].astype(np.int64)
            after = words - words.min()
            room(top + int(after.max()) + 1)
            tries = np.append(rng.integers(n_words + 1, top + 1, 64), top)  # the last one always fits
            fits = (parent[np.minimum(tries[:, None] + after, len(parent) - 1)] < 0).all(axis=1)
            fits &= tries + after.max() < len(parent)
            first = int(tries[fits.argmax()])
            above = node[rows[cuts[i]]]
            base[above] = first - words.min()
            parent[first + after] = above
            top = max(top, first + int(after.max()) + 1)
        single = rows[cuts[:-1][children == 1]]
        room(top + len(single))
        places = np.flatnonzero(parent < 0)[: len(single)]
        base[node[single]] = places - phrases[single, level]
        parent[places] = node[single]
        top = max(top, int(places.max()) + 1 if len(places) else 0)
        on = sizes > level
        node[on] = step(base, parent, node[on], phrases[on, level])
    return base, parent, node


def step(base: np.ndarray, parent: np.ndarray, node: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The nodes that lead on from ``node`` over ``word``; 0 where there is none."""
    to = base[node].astype(np.int64) + word
    to = np.where(to < len(parent), to, 0)
    return np.where((parent[to] == node) & (node > 0) & (word > 0), to, 0)


def _numbered(spark: SparkSession, texts: DataFrame, words: DataFrame, n_words: int) -> DataFrame:
    """``ids``: each text's words as little-endian 32-bit numbers, and a 0 for every break, rare
    word and end. Where there are too many words for one vocabulary, each takes a pass."""
    parts = -(-n_words // NODES) or 1
    for part in range(parts):
        vocabulary: dict[str, dict[bytes, int]] = {}
        for r in words.where(F.col("number") % parts == part).select("lang", "word", "number").toLocalIterator():
            vocabulary.setdefault(r["lang"], {})[r["word"].encode()] = r["number"]
        shared, last = spark.sparkContext.broadcast(vocabulary), part == parts - 1

        def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = []
                for lang, text, before in zip(batch["lang"], batch["text"], batch["ids"]):
                    get = shared.value.get(lang, {}).get
                    found = np.concatenate([*(np.fromiter(map(get, p, repeat(0)), "<i4", len(p)) for p in tokens(text or b"")),
                                            np.zeros(1, "<i4")])
                    ids.append((found if before is None else np.maximum(found, np.frombuffer(before, "<i4"))).tobytes())
                yield pd.DataFrame({"ids": ids}) if last else batch.assign(ids=ids)

        texts = stored(spark, texts.mapInPandas(number, "ids binary" if last else "lang string, text binary, ids binary"), "word-numbers")
    return texts


def _counted(spark: SparkSession, numbered: DataFrame, shorter: DataFrame, n_shorter: int, n_words: int, size: int,
             min_count: int) -> DataFrame:
    """``path, n`` of the frequent phrases of ``size`` words. ``shorter`` holds all of 2 to ``size - 1``."""
    parts, found = -(-n_shorter // NODES) or 1, None
    for part in range(parts):
        of_part = F.pmod(F.xxhash64(F.slice("path", 1, 2)), F.lit(parts)) == part
        rows = [r["path"] for r in shorter.where(of_part).select("path").toLocalIterator()]
        phrases = np.zeros((len(rows), size - 1), np.int32)
        for i, path in enumerate(rows):
            phrases[i, : len(path)] = path
        shared = spark.sparkContext.broadcast((*double_array(phrases, n_words), phrases))

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            base, parent, _, _ = shared.value

            def candidates(ids: np.ndarray) -> np.ndarray:
                node = ids.astype(np.int64)
                for k in range(1, size - 1):
                    node = step(base, parent, node[:-1], ids[k:])
                on = (node[:-1] > 0) & (ids[size - 1:] > 0)
                if parts == 1:  # another part may hold the phrase that a candidate ends with
                    on &= node[1:] > 0
                return node[:-1][on] * (n_words + 1) + ids[size - 1:][on]

            def summed(held: list[np.ndarray]) -> pd.DataFrame:
                codes, n = np.unique(np.concatenate(held), return_counts=True)
                return pd.DataFrame({"code": codes, "n": n})

            held: list[np.ndarray] = []
            for batch in batches:
                ids = np.frombuffer(b"".join(batch["ids"]), "<i4")
                for start in range(0, len(ids) - size + 1, SPAN):
                    held.append(candidates(ids[start: start + SPAN + size - 1]))
                    if sum(map(len, held)) > COUNTED:
                        yield summed(held)
                        held = []
            if held:
                yield summed(held)

        @F.pandas_udf("array<int>")
        def path_of(codes: pd.Series) -> pd.Series:
            _, _, end, phrases = shared.value
            node, word = codes.to_numpy() // (n_words + 1), codes.to_numpy() % (n_words + 1)
            if size == 2:
                return pd.Series(list(np.column_stack([node, word]).astype(np.int32)))
            order = np.argsort(end)
            rows = order[np.searchsorted(end, node, sorter=order)]
            return pd.Series(list(np.column_stack([phrases[rows], word]).astype(np.int32)))

        counts = numbered.mapInPandas(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        counts = stored(spark, counts.select(path_of("code").alias("path"), "n"), "phrases")
        shared.unpersist()
        found = counts if found is None else found.unionByName(counts)
    return found


def characteristic_phrases(spark: SparkSession, docs: DataFrame, min_count: int = 100, k: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``k`` best phrases of each language of ``docs``
    (text, lang), by score, count and phrase.

    ``a`` is how often the phrase stands in a text without a break, ``min_count`` times at least;
    ``l`` and ``r`` are the same for the two parts of its weakest cut, ``n`` is the number of all words
    of the language, and ``score`` is ``1000 * a * n / (l * r)``, rounded down. Phrases that only ever
    stand inside one longer phrase are left out.

    Texts that are null, empty or without words count nothing. A null language is ``und``. Repeated
    rows count each time, an empty table gives an empty result, and further columns are
    ignored whatever their names.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    counts = texts.mapInPandas(_word_counts, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = stored(spark, counts.where((F.col("n") >= min_count) | F.col("word").isNull()), "word-counts")
    totals = counts.where("word is null").select("lang", F.col("n").alias("total"))
    words = stored(spark, positions(counts.where("word is not null"), [F.asc("lang"), F.asc("word")], "number"), "words")
    n_words = words.count()
    numbered = _numbered(spark, texts.withColumn("ids", F.lit(None).cast("binary")), words, n_words)

    phrases = spark.createDataFrame([], "path array<int>, n bigint")
    n_phrases = 0
    for size in range(2, LONGEST + 1):
        more = _counted(spark, numbered, phrases, n_phrases, n_words, size, min_count)
        phrases = phrases.unionByName(more)
        if not (n_more := more.count()):
            break
        n_phrases += n_more
    return _scored(phrases, words, totals, k)


def _scored(phrases: DataFrame, words: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    size = F.size("path")
    whole = phrases.unionByName(words.select(F.array(F.col("number").cast("int")).alias("path"), "n"))
    inside = phrases.where(size > 2).select(F.explode(F.array(F.slice("path", 1, size - 1), F.slice("path", 2, size - 1))).alias("path"), "n")
    # A longer phrase is never more frequent than a part of it, so it covers the part if counts are equal.
    open_ = phrases.join(inside.distinct(), ["path", "n"], "left_anti")
    cuts = open_.select("path", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.slice("path", F.lit(1), F.col("cut")), "right": F.slice("path", F.col("cut") + 1, size - F.col("cut"))})
    parts = (cuts.join(whole.select(F.col("path").alias("left"), F.col("n").alias("l")), "left")
             .join(whole.select(F.col("path").alias("right"), F.col("n").alias("r")), "right"))
    known = words.select(F.col("number").cast("int").alias("first"), "lang").join(totals, "lang")
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(total as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = (parts.withColumn("first", F.col("path")[0]).join(known, "first").withColumn("score", score)
              .groupBy("path", "a", "lang", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))
    text = (scored.select("path", F.posexplode("path").alias("at", "number")).join(words.select(F.col("number").cast("int").alias("number"), "word"), "number")
            .groupBy("path").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = scored.join(text, "path").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
