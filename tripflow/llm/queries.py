"""The corpus operators over the tables of a data folder, each over all rows and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.bpe import encode_documents
from tripflow.llm.decontamination import contamination
from tripflow.llm.frames import cut
from tripflow.llm.language import identify_languages
from tripflow.llm.licenses import notices, scan_licenses
from tripflow.llm.line_dedup import remove_boilerplate
from tripflow.llm.near_duplicates import near_duplicates
from tripflow.llm.neighbours import nearest_neighbours
from tripflow.llm.passages import shared_passages
from tripflow.llm.quality import judge
from tripflow.llm.ranking import index_documents, search
from tripflow.llm.url_filter import judge_urls

#: The vocabulary's file in the folder that the environment variable TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: Host, path, and whether pages there are blocked.
URL_RULES = [("org", "/", False), ("example.org", "/es/", True), ("example.org", "/en/1", True), ("com", "/fr/", False), ("com", "/de/", True)]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with its group of near duplicates; one of each group is kept."""
    return near_duplicates(_table(spark, sf_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents without the lines that many sites share."""
    return remove_boilerplate(_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document shares with benchmark items; ``items_sha256`` digests their sorted ids."""
    found = contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses whose common notices each document contains."""
    return scan_licenses(_table(spark, sf_dir, "documents"), notices(spark))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of tokens of each document, and digests of its ids and of the decoded text."""
    encoded = encode_documents(_table(spark, sf_dir, "documents"), vocabulary_file())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document; a quarter of them, by a hash of the id, is held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, and whether it is accepted."""
    trusted = _table(spark, sf_dir, "labels").where("quality = 1")
    return judge(_table(spark, sf_dir, "documents"), trusted)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words and more that stand in several documents."""
    return shared_passages(_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of each fiftieth one, among all others."""
    return nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the address of each page is allowed, and the rule that says so."""
    return judge_urls(_table(spark, sf_dir, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, blocked boolean"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    items = _table(spark, sf_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    found = search(cut(index_documents(_table(spark, sf_dir, "documents"))), items)
    return found.withColumnRenamed("query_id", "item_id")
