"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept and returns those it keeps, in the same columns; the last
returns where each piece of text goes.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.llm.language import UNKNOWN, has_letter, identify_languages
from cellarlens.llm.near_duplicates import near_duplicates
from cellarlens.llm.packing import pack_documents
from cellarlens.llm.repeated_passages import remove_repeated_passages
from cellarlens.llm.source_mix import mix_sources
from cellarlens.llm.storage import stored, table, with_own_ids


def by_row(stage):
    """Let a stage that needs unique ids treat each row as a document of its own, also where ids are null or repeated."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        kept = stage(spark, with_own_ids(docs, "_given_id"), sf_dir)
        return kept.withColumn("doc_id", F.col("_given_id")).select(*docs.columns)
    return run_stage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; the others get the language they are written in.

    Where no document has both a text and a language to learn from, they keep the language they have.
    """
    found = identify_languages(docs, docs, keep=tuple(docs.columns)).filter(has_letter(F.col("text")))
    lang = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred")).otherwise(F.col("lang"))
    return found.withColumn("lang", lang).select(*docs.columns)


@by_row
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


@by_row
def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    cut = remove_repeated_passages(docs, carry=True).filter("n_removed = 0 or kept != ''")
    new = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


@by_row
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    copies = mix_sources(docs).filter("copies > 0").select("doc_id", F.col("copies").alias("_copies"))
    return docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", without_repeated_passages),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each reads what the one before has written."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
