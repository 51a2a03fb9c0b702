"""Packing documents into training sequences of a fixed length.

A document is its token ids and an end id. One longer than a sequence is cut into full
sequences; only its first piece may be shorter. Packing then needs only how many pieces
there are of each length, a table no longer than a sequence:

1. patterns of few lengths that fill a sequence exactly are listed: pairs, and two to seven
   equal lengths with one that fills the rest;
2. non-negative least squares finds how often to repeat each so that together they use up
   the table; where patterns ask for more of a length than there is, all get less in proportion,
   and the counts are rounded down;
3. what is left is packed by best fit, longest first. Where best fit alone needs fewer
   sequences, its plan is taken.

The plan says, for each length, which numbered pieces go where; each piece finds its place
by its number among the pieces of its length. No task needs to see the pieces together.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.tables import stored

#: What the tokenizer's splitting rule takes for white space.
BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A run without white space, with the space before it, is always tokenised on its own.
RUNS = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs whose ids a worker remembers before it starts afresh.
REMEMBERED = 100_000


class ByteTokenizer(dict):
    """Token ids, as little-endian 32-bit numbers, of runs of text; remembers what it has seen.

    ``vocabulary`` is the text of a byte-level BPE tokenizer file (JSON). Its tokens are numbered
    in the order of their merges, so the numbers also serve as merge ranks.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        import tiktoken

        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        data = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.added = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        self.added_ids = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in data["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, run: str) -> bytes:
        ids = self[run] = np.array(self.encoding.encode_ordinary(run), dtype="<u4").tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of ``text``. The file's added tokens are taken out whole, wherever they stand."""
        if len(self) > REMEMBERED:
            self.clear()
        found, at = [], 0
        for token in self.added.finditer(text):
            found += [*map(self.__getitem__, RUNS.findall(text, at, token.start())), self.added_ids[token[0]]]
            at = token.end()
        return b"".join([*found, *map(self.__getitem__, RUNS.findall(text, at))])


#: The tokenizer a worker used last, by its vocabulary.
_tokenizers: dict[str, ByteTokenizer] = {}


def token_pieces(spark: SparkSession, docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every piece of every document (null
    text: only the end id), with ``task`` and ``seq``, its number among the pieces of its
    length in that task, and with ``ids`` if asked for. ``vocabulary`` is the tokenizer
    file's content, which is broadcast."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = shared.value
        if vocabulary not in _tokenizers:
            _tokenizers.clear()
            _tokenizers[vocabulary] = ByteTokenizer(vocabulary)
        tokenizer = _tokenizers[vocabulary]
        task, seen, end = TaskContext.get().partitionId(), defaultdict(int), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = tokenizer.ids(text or "") + end
                n = len(ids) // 4
                first = (n - 1) % length + 1
                for piece, stop in enumerate(range(first, n + 1, length)):
                    start = max(0, stop - length) if piece else 0
                    part = ids[4 * start: 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), task, seen[stop - start],
                                 *([part] if with_ids else [])))
                    seen[stop - start] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "seq",
                                              *(["ids"] if with_ids else [])])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, seq bigint"
        + ", ids binary" * with_ids)


def patterns(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns (a, times, b) of ``times`` pieces of length a and one of length b that fill a
    sequence of ``length``."""
    found = [(a, k, length - k * a) for k in range(1, 8) for a in range(1, (length - 1) // k + 1)
             if k > 1 or a <= length - a]
    a, k, b = np.array(found or [(0, 0, 0)][:0], dtype=np.int64).reshape(-1, 3).T
    return a, k, b


def fit_repeats(counts: np.ndarray, a: np.ndarray, k: np.ndarray, b: np.ndarray, steps: int = 3000) -> np.ndarray:
    """Non-negative repeats x of the patterns with the least squared distance between what
    they use and ``counts``, by projected gradient steps with momentum."""
    use = lambda x: np.bincount(a, k * x, len(counts)) + np.bincount(b, x, len(counts))
    back = lambda r: k * r[a] + r[b]
    v = np.ones(len(a))
    for _ in range(30):  # the largest eigenvalue bounds the step
        v = back(use(v))
        top = np.linalg.norm(v)
        v /= top
    x = y = np.zeros(len(a))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - back(use(y) - counts) / (1.05 * top))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        x, y = new, new + (before - 1) / t * (new - x)
    return x


def plan_packing(counts: np.ndarray) -> np.ndarray:
    """The plan of :func:`plan_with` that needs fewer sequences: with or without patterns."""
    return min((plan_with(counts, by_patterns) for by_patterns in (True, False)), key=lambda p: p[1])[0]


def plan_with(counts: np.ndarray, by_patterns: bool) -> tuple[np.ndarray, int]:
    """Where the pieces go, as rows (length, first number, first sequence, offset), sorted; and the
    number of sequences.

    ``counts[n]`` is the number of pieces of length n; the last n is the sequence length. The
    pieces of a length numbered from ``first number`` up to the next row's go to sequences
    numbered upwards from ``first sequence``, at ``offset``.
    """
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    given, runs, sequences = np.zeros(size + 1, np.int64), [], 0

    def place(n: int, many: int, first: int, offset: int) -> None:
        runs.append((n, given[n], first, offset))
        given[n] += many
        left[n] -= many

    place(size, int(left[size]), 0, 0)
    sequences = int(given[size])
    a, k, b = patterns(size)
    if by_patterns and len(a) and left.any():
        repeats = fit_repeats(left.astype(float), a, k, b)
        asked = np.bincount(a, k * repeats, len(left)) + np.bincount(b, repeats, len(left))
        share = np.minimum(1, left / np.maximum(asked, 1e-9))
        repeats *= np.minimum(share[a], share[b])
        for i in np.argsort(-repeats, kind="stable"):
            n, times, rest = int(a[i]), int(k[i]), int(b[i])
            many = int(repeats[i])
            many = min(many, left[n] // (times + 1)) if n == rest else min(many, left[n] // times, left[rest])
            if many > 0:
                for j in range(times):
                    place(n, many, sequences, j * n)
                place(rest, many, sequences, times * n)
                sequences += many
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # space left: ranges of sequences
    for n in range(size - 1, 0, -1):
        while left[n]:
            space = next((s for s in range(n, size) if room[s]), None)
            if space is None:  # as many new sequences as these pieces need
                fit = min(size // n, int(left[n]))
                many = int(left[n]) // fit
                for j in range(fit):
                    place(n, many, sequences, j * n)
                room[size - fit * n].append((sequences, many))
                sequences += many
                continue
            first, many = room[space].pop()
            used = min(many, int(left[n]))
            place(n, used, first, size - space)
            if used < many:
                room[space].append((first + used, many - used))
            if space > n:
                room[space - n].append((first, used))
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4), sequences


def pack(spark: SparkSession, docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0,
         with_ids: bool = False) -> DataFrame:
    """The pieces of :func:`token_pieces` with ``sequence_id`` and ``offset``: their place in
    gapless sequences of at most ``length`` tokens. An empty table gives no pieces; repeated
    rows are packed each for itself."""
    pieces = stored(spark, token_pieces(spark, docs, vocabulary, length, end_id, with_ids), "token-pieces")
    groups = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("many"))
    groups = stored(spark, groups, "piece-counts")
    counts = np.zeros(length + 1, np.int64)
    for row in groups.groupBy("length").agg(F.sum("many").alias("many")).collect():
        counts[row["length"]] = row["many"]
    shared = spark.sparkContext.broadcast(plan_packing(counts))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = groups.select("length", "task", F.coalesce(F.sum("many").over(before), F.lit(0)).alias("first"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def places(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        plan = shared.value
        n, number = lengths.to_numpy(), numbers.to_numpy()
        out = np.zeros((len(n), 2), np.int64)
        for each in np.unique(n):
            a, b = np.searchsorted(plan[:, 0], [each, each + 1])
            own = n == each
            run = a + np.searchsorted(plan[a:b, 1], number[own], side="right") - 1
            out[own] = np.column_stack([plan[run, 2] + number[own] - plan[run, 1], plan[run, 3]])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    numbered = pieces.join(firsts, ["length", "task"])
    placed = numbered.withColumn("place", places("length", F.col("first") + F.col("seq")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset",
                         *(["ids"] if with_ids else []))
