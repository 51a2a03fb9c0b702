"""Dropping lines that many documents share, such as menus, notices and slogans.

Most lines occur once, so they should not be shuffled. Two Bloom filters find the others:
a bit in the first says that a line with this hash was seen, in the second that it was seen
again in another document. Each task sends the bits it sets, and the bits are merged per
range of the filter, so no task or machine holds more than one filter. Only lines found in
the second filter are shuffled, by a 128-bit digest, to count their documents exactly. A
filter that is too small for a corpus sends more lines to that step and changes no result.

A line's key is the line without white space at its ends, A-Z in lower case.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.tables import stored

SPACE = b" \t\n\x0b\x0c\r"
#: Bits of a filter that are merged together.
RANGE = 1 << 19
#: Lines whose bits a task gathers before it sends them.
GATHERED = 1 << 20


def _digest(line: bytes, min_chars: int) -> bytes | None:
    """The digest of a lower-cased line's key, or None if the key is too short to count."""
    key = line.strip(SPACE)
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _digests(text: str | None, min_chars: int) -> set[bytes]:
    found = {_digest(line, min_chars) for line in (text or "").encode().lower().split(b"\n")}
    found.discard(None)
    return found


def _positions(digests: list[bytes], bits: int) -> np.ndarray:
    """Two bits for each digest, one in each half of the filter."""
    words = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)
    return (words % np.uint64(bits // 2)).astype(np.int64) + np.array([0, bits // 2])


def _suspects(spark: SparkSession, docs: DataFrame, min_chars: int, bits: int) -> DataFrame:
    """``digest, doc_id`` for the lines that two documents or more may share."""

    def set_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def sent(digests: list[bytes]) -> pd.DataFrame:
            at, times = np.unique(_positions(digests, bits), return_counts=True)
            cuts = np.flatnonzero(np.diff(at // RANGE)) + 1
            return pd.DataFrame([(int(a[0] // RANGE), (a % RANGE).astype("<u4").tobytes(),
                                  (a[t > 1] % RANGE).astype("<u4").tobytes())
                                 for a, t in zip(np.split(at, cuts), np.split(times, cuts))],
                                columns=["part", "once", "twice"])

        gathered: list[bytes] = []
        for batch in batches:
            for text in batch["text"]:
                gathered.extend(_digests(text, min_chars))
                if len(gathered) >= GATHERED:
                    yield sent(gathered)
                    gathered = []
        if gathered:
            yield sent(gathered)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, first, second in zip(batch["part"], batch["once"], batch["twice"]):
                seen = once.setdefault(part, np.zeros(RANGE, bool))
                again = twice.setdefault(part, np.zeros(RANGE, bool))
                at = np.frombuffer(first, "<u4")
                again[at[seen[at]]] = True
                again[np.frombuffer(second, "<u4")] = True
                seen[at] = True
        for part, again in twice.items():
            yield pd.DataFrame({"part": [part], "bits": [np.packbits(again, bitorder="little").tobytes()]})

    sent = docs.select("text").mapInPandas(set_bits, "part int, once binary, twice binary")
    merged = sent.repartition("part").mapInPandas(merge, "part int, bits binary").collect()
    twice = np.zeros(bits // 8, np.uint8)
    for row in merged:
        twice[row["part"] * RANGE // 8: (row["part"] + 1) * RANGE // 8] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(twice)

    def suspected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        again = shared.value
        for batch in batches:
            digests, ids = [], []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                own = _digests(text, min_chars)
                digests.extend(own)
                ids.extend([doc_id] * len(own))
            if digests:
                at = _positions(digests, bits)
                hit = (again[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1)
                yield pd.DataFrame({"digest": [d for d, h in zip(digests, hit) if h],
                                    "doc_id": pd.array([i for i, h in zip(ids, hit) if h], dtype="Int64")})

    return docs.mapInPandas(suspected, "digest binary, doc_id bigint")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_docs: int = 5, min_chars: int = 40,
                        filter_bits: int = 1 << 27) -> DataFrame:
    """``docs`` with all its columns, ``text`` without repeated lines, in ``row``; besides,
    ``n_lines`` (before) and ``n_dropped``.

    Lines whose key has ``min_chars`` code points or more and stands in ``min_docs`` documents
    (distinct doc_ids) or more stay only in the document with the largest doc_id that holds
    them. A null text counts as one empty line and stays null; a null doc_id is not counted
    and never the largest. ``filter_bits`` is the size of a Bloom filter (16 MB by default):
    it bounds what is broadcast, not what is found. Other columns may have any name.
    """
    lines = stored(spark, _suspects(spark, docs.select("doc_id", "text"), min_chars, filter_bits), "shared-lines")
    repeated = (lines.groupBy("digest", "doc_id").agg(F.lit(1).alias("one"))
                .groupBy("digest").agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
                .where(F.col("n_docs") >= min_docs).select("digest", "keeper"))
    repeated = stored(spark, repeated, "repeated-lines")
    drops = (lines.join(repeated, "digest").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_set("digest").alias("drop")))

    @F.pandas_udf("text string, n_dropped bigint")
    def without(texts: pd.Series, drop: pd.Series) -> pd.DataFrame:
        out = []
        for text, digests in zip(texts, drop):
            if text is None:
                out.append((None, 0))
                continue
            gone, lines_ = set(map(bytes, digests)), text.split("\n")
            kept = [x for x in lines_ if _digest(x.encode().lower(), min_chars) not in gone]
            out.append(("\n".join(kept), len(lines_) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_dropped"])

    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    # Texts are large and lists of dropped lines small, so the lists are hashed, not the texts sorted.
    both = whole.join(drops.hint("shuffle_hash"), F.col("row.doc_id").eqNullSafe(F.col("in_doc")), "left")
    text = F.col("row.text")
    cut = without(F.when(F.col("drop").isNotNull(), text), F.col("drop"))
    n_lines = F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(1))
    return (both.select("row", n_lines.cast("bigint").alias("n_lines"), cut.alias("cut"))
            .select(F.col("row").withField("text", F.coalesce("cut.text", "row.text")).alias("row"),
                    "n_lines", F.col("cut.n_dropped").alias("n_dropped")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; documents that lose all their words go."""
    found = drop_repeated_lines(spark, docs)
    emptied = (F.col("n_dropped") > 0) & ~F.col("row.text").rlike(r"[^\x20\x09-\x0D]")
    kept = found.where(~F.coalesce(emptied, F.lit(False))).select("row.*")
    return kept.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else kept
