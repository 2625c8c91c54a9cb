"""From raw documents to training shards.

Each stage's result is written to the shared folder as Parquet and read again
as the next one's documents, so a lost executor never costs more than a stage.

All stages treat odd rows alike. A null text counts as an empty one, which is
neither toxic, nor a near duplicate, nor contaminated. Rows with null ids,
languages or sources are treated like others, extra columns pass through, and
an empty table gives an empty result. Mixing may take any row up to three times
or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plcgrid.llm.contamination import without_contaminated
from plcgrid.llm.mixing import mixed
from plcgrid.llm.near_duplicates import without_near_duplicates
from plcgrid.llm.sharding import interleaved_shards
from plcgrid.llm.storage import saved
from plcgrid.llm.toxicity import train, without_toxic
from plcgrid.sources.csv import read_parquet_table

SHARDS = 24

# Documents are near duplicates if so many per cent of their five-word shingles are equal.
NEAR_DUPLICATE_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones doesn't find toxic."""
    return without_toxic(docs, train(docs, read_parquet_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs, NEAR_DUPLICATE_PERCENT)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't made up of benchmark passages to a notable part."""
    return without_contaminated(docs, read_parquet_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    return mixed(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return interleaved_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
