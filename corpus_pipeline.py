"""Prepares the table of documents for training, stage by stage.

Each stage reads what the stage before it has kept and is written before the next starts, so
that a lost executor costs a part of one stage at most. The last stage gives the tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.bpe import encode_documents
from tripflow.llm.decontamination import contamination
from tripflow.llm.frames import cut, hinted, unused
from tripflow.llm.line_dedup import remove_boilerplate
from tripflow.llm.near_duplicates import near_duplicates
from tripflow.llm.quality import judge
from tripflow.llm.queries import vocabulary_file
from tripflow.session import new_run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _key() -> Column:
    """A document's id; one without an id is known by its text, with a number beyond usual ids."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(F.lit(1 << 62)))


def _without(docs: DataFrame, rejected: DataFrame, key: Column) -> DataFrame:
    """The documents whose ``key`` is not among the ``rejected`` ones."""
    name = unused(docs, "rejected")
    return docs.join(hinted(cut(rejected.toDF(name).distinct())), key.eqNullSafe(F.col(name)), "left_anti")


def _once(docs: DataFrame) -> DataFrame:
    """The documents with one row for each id and text. Only repeated rows are moved."""
    key, name = F.struct(_key(), F.xxhash64("text")), unused(docs, "repeated")
    repeated = cut(docs.groupBy(key.alias(name)).agg(F.count("*").alias("n")).where("n > 1").select(name))
    if repeated.isEmpty():
        return docs
    copies = docs.join(hinted(repeated), key == F.col(name), "left_semi")
    return docs.join(hinted(repeated), key == F.col(name), "left_anti").union(copies.dropDuplicates(["doc_id", "text"]))


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose perplexity is unusual for trusted text of their language."""
    verdicts = judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1"))
    return _without(docs, verdicts.where("not accepted").select(F.struct("doc_id", "key")), F.struct("doc_id", F.xxhash64("text")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that many sites share."""
    clean = remove_boilerplate(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return clean.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    docs = _once(docs)
    groups = near_duplicates(docs.select(_key().alias("doc_id"), "text"))
    return _without(docs, groups.where("not kept").select("doc_id"), _key())


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = contamination(docs.select(_key().alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("n_hit > 0").select("doc_id"), _key())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, as stored in token shards, and their number."""
    encoded = encode_documents(docs, vocabulary_file(), decode=False)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality", reject_low_quality),
    ("lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each result stays in the shared work folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
