"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written
and read back before the next stage, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meritgrid.llm.fm_index import without_seen_passages
from meritgrid.llm.jaccard_join import keep_one_of_each
from meritgrid.llm.jobs import MIX_BLOCK
from meritgrid.llm.mixing import in_mixed_order
from meritgrid.llm.sentencepiece import encode, read_model
from meritgrid.llm.storage import stored
from meritgrid.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, finds toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that occur earlier in the corpus."""
    return without_seen_passages(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents so that every stretch holds the sources by their weights."""
    return in_mixed_order(docs, MIX_BLOCK)


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text as SentencePiece ids, with its place in the mixture.

    Files are not read back in the order in which they were written, so the places
    are worked out again; sorting by ``mix_slot`` and ``mix_start`` gives the mixed order.
    """
    return encode(in_mixed_order(docs, MIX_BLOCK, places=True), read_model(), keep=("mix_slot", "mix_start"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("mixture", mix),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
