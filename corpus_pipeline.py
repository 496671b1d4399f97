"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept. ``run`` stores the result of
every stage, so a failure repeats one stage and not the whole pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.language import keep_known_languages
from tillbook.llm.mixing import mixed_texts
from tillbook.llm.ngram_join import drop_near_duplicates
from tillbook.llm.packing import pack_texts
from tillbook.llm.secret_scan import mask_secrets
from tillbook.llm.tokens import default_tokenizer
from tillbook.sources.tables import stored, table_path

#: Text that a task hands to Python at once.
BATCH_SIZE = "2m"


def small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by size: as many rows as usual would take more memory the longer the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_SIZE)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set every document's language; those without any go."""
    small_batches(spark)
    return keep_known_languages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    small_batches(spark)
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials; every document stays."""
    small_batches(spark)
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or cut each source's texts to its share of the mix."""
    return mixed_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences, token ids included."""
    small_batches(spark)
    return pack_texts(docs, default_tokenizer(), keep_ids=True)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
