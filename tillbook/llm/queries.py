"""Corpus jobs over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.clustering import cluster_vectors
from tillbook.llm.language import identify_languages
from tillbook.llm.manifest import FIELDS, prove_documents, row_digest
from tillbook.llm.mixing import mixture_plan
from tillbook.llm.ngram_join import near_duplicates
from tillbook.llm.packing import pack_texts
from tillbook.llm.quality import judge_quality
from tillbook.llm.secret_scan import find_secrets
from tillbook.llm.sharding import assign_shards
from tillbook.llm.token_files import read_documents, write_token_files
from tillbook.llm.tokens import default_tokenizer
from tillbook.llm.toxicity import score_toxicity
from tillbook.llm.url_filter import filter_urls
from tillbook.llm.vector_dedup import near_duplicate_vectors
from tillbook.sources.tables import shared_scratch, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int):
    """Stable fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word n-gram sets are at least 75% alike."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of the labels is held out from learning."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    scored = score_toxicity(docs, labels.where(_fold(3) != 1))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return pack_texts(_table(spark, tables_dir, "documents"), default_tokenizer())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of the labels is held out from learning."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, docs.where(_fold(5) != 0))
    return found.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(_table(spark, tables_dir, "documents"))


#: Sites that are always allowed or blocked, by host and the start of the path.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixture_plan(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document among 64."""
    shards = [f"shard-{k:02d}" for k in range(64)]
    return assign_shards(_table(spark, tables_dir, "documents").select("doc_id", "source"), "doc_id", shards)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether to keep it."""
    return judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's url may be used.

    The number in a url's path is the document that the page shows, so that
    document's labels tell whether the page was bad: of low quality or toxic.
    """
    pages, labels = _table(spark, tables_dir, "pages").select("page_id", "url"), _table(spark, tables_dir, "labels")
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    shown = F.regexp_extract("url", r"://[^/?#]*/[^?#]*?([0-9]+)[^0-9/?#]*/?(?:[?#]|$)", 1)
    return filter_urls(pages.withColumn("doc_id", shown.try_cast("long")).join(known, "doc_id", "left"), SITE_RULES)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster among 16, after three rounds of moving the centroids."""
    return cluster_vectors(_table(spark, tables_dir, "embeddings"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from compressed token files."""
    path = shared_scratch(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), path, default_tokenizer())
    return read_documents(spark, path)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, where one in seven arrives with a changed length."""
    changed = [F.try_add("n_chars", F.lit(1)) if c == "n_chars" else F.col(c) for c in FIELDS]
    return prove_documents(_table(spark, tables_dir, "documents"), F.when(_fold(7) == 0, row_digest(changed)))
