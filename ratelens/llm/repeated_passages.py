"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over the last 16 bytes of a text. A text is cut where the hash is smaller than
at any place within 24 bytes on either side, so cuts depend on the words around them alone:
an insertion moves the cuts next to it and no others, and a passage that stands in two texts
is cut in the same places in both. Equal chunks in a row count as one. Chunks (about 50 bytes) are compared by digest. Runs of
consecutive chunks that other documents hold too are joined to passages.

The ends of a passage may lie in chunks that reach beyond it, so what is found is up to some
fifteen words shorter at either end. Passages of 50 shared words are found with
``min_words=20``; shorter repeats such as single sentences are left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.near_duplicates import span_hashes
from ratelens.llm.tables import stored

#: A random number for each byte, from a fixed seed.
GEAR = np.random.default_rng(20240229).integers(0, 1 << 32, 256, dtype=np.uint32)
REACH = 24
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gears of the last 16 bytes, each shifted by twice its age."""
    sums = GEAR[data]
    for age in (1, 2, 4, 8):
        sums[age:] += sums[:-age] << np.uint32(2 * age)
    return sums


def cuts(data: np.ndarray) -> np.ndarray:
    """Where chunks end: after bytes whose hash is the smallest within reach. Text that repeats
    itself within reach is cut at every repetition."""
    hashes = gear_hash(data)
    low = hashes.copy()
    for by in (1, 2, 4, 8, REACH - 16):  # the smallest of the last 2, 4, 8, 16 and REACH
        low[by:] = np.minimum(low[by:], low[:-by])
    before = np.append(np.uint32(0xFFFFFFFF), low[:-1])
    ahead = np.append(low[REACH:], np.zeros(min(REACH, len(low)), np.uint32))
    return np.flatnonzero((hashes <= before) & (hashes <= ahead)) + 1


def _split(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``text``, and where its chunks start and end, with their digests."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = cuts(data)
    if not len(ends) or ends[-1] < len(data):
        ends = np.append(ends, len(data))
    starts = np.append(0, ends[:-1])
    digests = span_hashes(data, starts, ends)
    new = np.append(True, digests[1:] != digests[:-1])  # repetitions in a row are one chunk
    starts = starts[new]
    return data, starts, np.append(starts[1:], len(data)), digests[new].view(np.int64)


def _places(text: str | None) -> tuple[np.ndarray, ...]:
    """Number, first and last character, words and digest of each chunk of ``text``."""
    data, starts, ends, digests = _split(text)
    blank = _BLANK[data]
    words = np.append(0, np.cumsum(~blank & np.append(True, blank[:-1])))
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return np.arange(len(ends), dtype=np.int32), chars[starts], chars[ends], (words[ends] - words[starts]).astype(np.int32), digests


def _by_text(batches: Iterator[pd.DataFrame], columns: list[str], of: Callable[[str | None], tuple[np.ndarray, ...]]) -> Iterator[pd.DataFrame]:
    """For each text the rows that ``of`` makes of it, as ``columns``, beside the text's other columns.
    A table is made for 500 texts at once, as making one takes longer than cutting a text."""
    for batch in batches:
        for first in range(0, len(batch), 500):
            texts = batch.iloc[first: first + 500]
            found = [of(text) for text in texts["text"]]
            rows = [len(arrays[0]) for arrays in found]
            yield pd.DataFrame({c: np.repeat(texts[c].to_numpy(), rows) for c in texts.columns.drop("text")}
                               | {c: np.concatenate(arrays) for c, arrays in zip(columns, zip(*found))})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _by_text(batches, ["digest"], lambda text: _split(text)[3:])


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _by_text(batches, ["chunk", "start", "end", "words", "digest"], _places)


def find_repeated_passages(spark: SparkSession, docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``doc_id, text_hash, start, end, n_words, first_doc_id`` for each passage that another
    document holds too. ``start`` and ``end`` are character positions; ``first_doc_id`` is the
    smallest doc_id that holds a part of it, which may be the document itself. A passage of
    ``min_words`` is split where the document starts or ceases to be the first that holds it, so
    every part is either first found here or wholly in documents before.

    Documents without such a passage do not appear. Repeats within one document do not count.
    Null and empty texts have no passages, and rows with a null doc_id are passed over.
    """
    rows = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    # Cutting the texts twice costs less than keeping all chunks: few of them are shared.
    chunks = rows.mapInPandas(
        _chunks, "doc_id bigint, text_hash bigint, chunk int, start bigint, end bigint, words int, digest bigint")
    digests = rows.select("doc_id", "text").mapInPandas(_digests, "doc_id bigint, digest bigint")
    shared = (digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("digest", "first"))
    shared = stored(spark, shared, "shared-chunks")
    found = stored(spark, chunks.join(shared.hint("merge"), "digest"), "chunks-found").distinct()
    order = Window.partitionBy("doc_id", "text_hash").orderBy("chunk")
    own = found.withColumns({"run": F.col("chunk") - F.row_number().over(order), "own": F.col("first") == F.col("doc_id")})
    alike = Window.partitionBy("doc_id", "text_hash", "own").orderBy("chunk")
    whole = Window.partitionBy("doc_id", "text_hash", "run")
    parts = own.withColumns({"part": F.col("chunk") - F.row_number().over(alike), "run_words": F.sum("words").over(whole)})
    return (parts.where(F.col("run_words") >= min_words).groupBy("doc_id", "text_hash", "own", "part")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
                 F.min("first").alias("first_doc_id"))
            .select("doc_id", "text_hash", "start", "end", "n_words", "first_doc_id"))


def cut_passages(docs: DataFrame, passages: DataFrame, how: str = "left") -> DataFrame:
    """``doc_id, text_hash, text`` of every row of ``docs`` without those ``passages`` that an earlier
    document holds; ``text_hash`` is that of the whole text. With ``how="inner"`` only rows that
    hold one of the passages, cut out or not."""
    cut = F.collect_set(F.when(F.col("first_doc_id") < F.col("doc_id"), F.struct("start", "end")))
    gone = passages.groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h")).agg(F.array_sort(cut).alias("gone"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at"))
    kept = F.aggregate("gone", start, lambda a, x: F.struct(
        F.concat(a["text"], F.substring(F.col("text"), a["at"] + 1, x["start"] - a["at"])).alias("text"), x["end"].alias("at")),
        lambda a: F.concat(a["text"], F.substring(F.col("text"), a["at"] + 1, F.length("text"))))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return (rows.join(gone, (F.col("doc_id") == F.col("d")) & (F.col("text_hash") == F.col("h")), how)
            .select("doc_id", "text_hash", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``doc_id, text`` with each repeated passage cut out of all documents but the first."""
    return cut_passages(docs, find_repeated_passages(spark, docs, min_words)).select("doc_id", "text")
