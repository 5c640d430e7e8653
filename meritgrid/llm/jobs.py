"""Corpus jobs: each takes (spark, data_dir) and applies one operator to a whole input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid.llm.ball_tree import largest_products
from meritgrid.llm.fm_index import remove_seen_passages
from meritgrid.llm.jaccard_join import near_duplicates
from meritgrid.llm.language_model import score_texts
from meritgrid.llm.lexical_search import search
from meritgrid.llm.mixing import flattened_weights, mix_sources
from meritgrid.llm.phrases import collocations
from meritgrid.llm.sentencepiece import encode, read_model
from meritgrid.llm.storage import shared_folder
from meritgrid.llm.suffix_levels import remove_seen_bytes
from meritgrid.llm.toxicity import score_toxicity
from meritgrid.llm.training_order import read_ranks, write_training_order
from meritgrid.llm.vantage_tree import nearest_neighbours

#: Characters in a block of the source mixture.
MIX_BLOCK = 1 << 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _share(column: str, parts: int) -> Column:
    """A stable number from 0 to parts - 1 for each id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document when sources are mixed by the square root of their size."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", F.length("text").alias("chars"))
    chars = F.col("chars")
    return mix_sources(docs, flattened_weights(docs, chars), chars, MIX_BLOCK)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside a held-out fifth."""
    held_out = F.coalesce(_share("doc_id", 5) == 0, F.lit(False))
    return score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), held_out)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    return remove_seen_passages(_table(spark, data_dir, "documents"), digest=True)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as binary token shards in training order, with each document's place."""
    return write_training_order(_table(spark, data_dir, "documents"), shared_folder(spark, "shards"), read_ranks())


def byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    return remove_seen_bytes(_table(spark, data_dir, "documents"), digest=True)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    return encode(_table(spark, data_dir, "documents"), read_model())


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate class and number of links."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a model learned without a held-out seventh."""
    return score_texts(_table(spark, data_dir, "documents"), _share("doc_id", 7) == 2)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest integer inner products for every fiftieth vector."""
    return largest_products(_table(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to five words in each language of the documents."""
    return collocations(_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    return search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
