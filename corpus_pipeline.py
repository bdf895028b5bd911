"""From raw documents to token ids: each stage works on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.byte_pairs import RANK_FILE, encode
from courtline.llm.exact_dedup import exact_duplicates
from courtline.llm.language import identify_language, pages_of_documents
from courtline.llm.near_dedup import near_duplicates
from courtline.llm.source_mix import mix, three_one_two
from courtline.llm.tables import written


#: Ids from here on are made up here, for rows that have none of their own.
OWN_IDS = 1 << 62


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with one more column, whose name is returned: an id that tells rows apart.

    It is the ``doc_id``, or a large number made of id and text where there is
    none or several rows share it. Only rows that agree in id and text share a number.
    """
    name = "row_id"
    while name in docs.columns:
        name += "_"
    again = written(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(
        "doc_id", F.lit(True).alias(name)), "repeated-ids")
    own = F.lit(OWN_IDS) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(OWN_IDS))
    alone = F.col("doc_id").isNotNull() & F.col(name).isNull()
    return docs.join(again, "doc_id", "left").withColumn(name, F.when(alone, F.col("doc_id").cast("long")).otherwise(own)), name


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no known language."""
    rows, row_id = with_row_ids(docs)
    found = identify_language(rows.select(F.col(row_id).alias("doc_id"), "text", "lang"), pages_of_documents(spark, sf_dir))
    gone = written(found.where("not kept").select(F.col("doc_id").alias(row_id)).distinct(), "rejected")
    return rows.join(gone, row_id, "left_anti").select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each text, once; one without an id only where no other has its text."""
    rows, row_id = with_row_ids(docs)
    marks = written(exact_duplicates(rows.select(F.col(row_id).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(row_id), "kept"), "marks")
    again = written(marks.where("kept").groupBy(row_id).count().where("count > 1").select(row_id), "repeated-rows")
    gone = written(marks.where("not kept").select(row_id).union(again).distinct(), "copies")
    once = rows.join(again, row_id, "left_semi").dropDuplicates([row_id])
    return rows.join(gone, row_id, "left_anti").unionByName(once).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: runs of five words, similarity 0.8."""
    rows, row_id = with_row_ids(docs)
    found = near_duplicates(rows.select(F.col(row_id).alias("doc_id"), "text"), length=5)
    gone = written(found.where("component_id <> doc_id").select(F.col("doc_id").alias(row_id)).distinct(), "near")
    return rows.join(gone, row_id, "left_anti").select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    A document of which only a part is wanted stays whole.
    """
    whole = docs.select("doc_id", "text", F.array("source").alias("sources"), F.struct(*docs.columns).alias("document"))
    taken, _ = mix(whole, three_one_two, keep=["document"])
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return taken.where("taken > 0").select("document", F.explode(F.array_repeat(F.lit(0), copies))).select("document.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text with the vocabulary in the folder that TOKENIZER_DIR names: ``doc_id`` and ``ids``."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("known language", in_known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_by_source),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
