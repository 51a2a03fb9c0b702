"""From raw documents to packed training sequences.

Each stage takes the session, the documents kept so far and the table folder, and returns
the documents it keeps, with the columns of ``documents``; the last one returns packed token
pieces. Stages are separated by Parquet tables in shared storage, so a lost executor never
costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.llm.languages import known_language
from ratelens.llm.mixing import mixed
from ratelens.llm.near_duplicates import without_near_duplicates
from ratelens.llm.packing import pack
from ratelens.llm.queries import tokenizer_file
from ratelens.llm.repeated_lines import without_repeated_lines
from ratelens.llm.tables import stored, table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps texts in one of the corpus's languages; texts without a letter go."""
    return known_language(spark, docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that many documents share; documents made of nothing else go."""
    return without_repeated_lines(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return without_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes and repeats documents so that sources reach their target weights."""
    return mixed(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the documents' token pieces in sequences of 2048 tokens."""
    return pack(spark, docs, tokenizer_file(spark))


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns what the last one returns."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
