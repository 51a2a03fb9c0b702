"""The operators applied, with production settings, to the whole tables of a folder.

Every function takes a session and a folder and returns a DataFrame. Where an operator
returns texts, spans or files, the query returns short digests of them instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.fingerprints import simhash_groups
from ratelens.llm.languages import UNDETERMINED, identify_languages, train
from ratelens.llm.licenses import scan_licenses
from ratelens.llm.mixing import mix_sources
from ratelens.llm.near_duplicates import near_duplicates as find_near_duplicates
from ratelens.llm.packing import pack
from ratelens.llm.page_text import extract_pages
from ratelens.llm.phrases import characteristic_phrases
from ratelens.llm.quality_rules import judge
from ratelens.llm.ranked_search import ranked_search
from ratelens.llm.repeated_lines import drop_repeated_lines
from ratelens.llm.repeated_passages import cut_passages, find_repeated_passages
from ratelens.llm.tables import stored, table
from ratelens.llm.vector_graph import nearest_vectors as find_nearest_vectors


def tokenizer_file(spark: SparkSession, folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file in ``folder`` (by default the one that the environment
    variable TOKENIZER_DIR names on the submitting machine)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources with rotating weights takes from each document."""
    found = mix_sources(spark, table(spark, folder, "documents"))
    return found.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's token pieces in sequences of 2048 tokens."""
    return pack(spark, table(spark, folder, "documents"), tokenizer_file(spark))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses as repeated ones, and a digest of what it keeps."""
    found = drop_repeated_lines(spark, table(spark, folder, "documents"))
    kept = F.coalesce("row.text", F.lit(""))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document. A quarter of the documents, by a checksum of
    their ids, is held out of training to measure accuracy on."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    group = F.crc32(F.col("doc_id").cast("string")) % 4
    model = train(docs.where(group != 2))
    found = identify_languages(spark, docs, model)
    return found.select("doc_id", F.coalesce(group == 2, F.lit(False)).alias("held_out"),
                        F.coalesce("lang_pred", F.lit(UNDETERMINED)).alias("lang_pred"), "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    found = find_near_duplicates(spark, table(spark, folder, "documents"), threshold=0.85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return judge(spark, table(spark, folder, "documents")).drop("lang", "source")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document, as counts and labels."""
    found = scan_licenses(spark, table(spark, folder, "documents"))
    starts = F.flatten(F.map_values("places"))
    base = F.array_sort(F.map_keys(F.map_filter("places", lambda k, v: F.size(v) > 0)))
    shares = F.array_max(F.concat(F.col("notices.share"), F.array(F.when(F.size(base) > 0, 1.0).otherwise(0.0))))
    return found.select("doc_id", "n_words", F.size(starts).cast("bigint").alias("n_base"),
                        F.array_min(starts).cast("bigint").alias("first_word"), F.array_max(starts).cast("bigint").alias("last_word"),
                        F.array_join(base, ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_union(base, F.col("notices.label"))), ",").alias("labels"),
                        shares.alias("score"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length."""
    found = extract_pages(spark, table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that another document holds too, with the length and a digest
    of what the document keeps once passages of earlier documents are cut out."""
    docs = table(spark, folder, "documents")
    passages = stored(spark, find_repeated_passages(spark, docs), "passages")
    kept = cut_passages(docs, passages, how="inner").select(
        "doc_id", "text_hash", F.length("text").cast("bigint").alias("kept_chars"), F.sha2("text", 256).alias("kept_sha256")).distinct()
    return passages.join(kept, ["doc_id", "text_hash"]).drop("text_hash")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, searched among all."""
    vectors = table(spark, folder, "embeddings")
    return find_nearest_vectors(spark, vectors, vectors.where("vec_id % 20 = 0"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of documents close to it."""
    found = simhash_groups(spark, table(spark, folder, "documents"))
    shown = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", shown.alias("fingerprint"), "component_id")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its terms."""
    return ranked_search(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return characteristic_phrases(spark, table(spark, folder, "documents"))
