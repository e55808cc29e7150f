"""Runnable corpus jobs: each takes a session and the folder holding the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .language import held_out, identify_languages
from .license_scan import scan_licenses
from .near_duplicates import near_duplicates
from .nearest import nearest_neighbours
from .packing import pack_documents
from .personal_data import find_personal_data, labelled_lines
from .repeated_passages import remove_repeated_passages
from .source_mix import mix_sources
from .storage import stored, table, with_own_ids
from .token_alignment import align_tokens
from .top_k import top_inner_products
from .url_filter import judge_urls

#: Which crawled pages may be used: verdict, host and path of each rule.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every page by the allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).drop("url")


def document_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix in which the sources weigh 1, 2, 3 in turn."""
    return mix_sources(table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(table(spark, tables_dir, "documents")).drop("matches")


def embedding_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector with all others."""
    return top_inner_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth vector among all others."""
    return nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the labelled documents is kept from training."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    found = identify_languages(docs, docs.filter(~F.col("held_out")), keep=("doc_id", "held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document; near-duplicates never share a sequence."""
    docs = with_own_ids(table(spark, tables_dir, "documents").select("doc_id", "text", "source"), "given_id")
    groups = stored(near_duplicates(docs).select("doc_id", "component_id"))
    grouped = docs.join(groups, "doc_id").select(F.col("given_id").alias("doc_id"), "text", "source", "component_id")
    return pack_documents(grouped, cluster="component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4)


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes that earlier documents have."""
    return remove_repeated_passages(table(spark, tables_dir, "documents"), texts=False)


def document_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies meet over every document; both lie in ``tokenizer_dir`` (TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and network addresses, card and phone numbers of every document."""
    return find_personal_data(table(spark, tables_dir, "documents"), labelled_lines(spark))
