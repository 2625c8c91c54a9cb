"""Ready-made corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plcgrid.llm import language
from plcgrid.llm.contamination import contamination
from plcgrid.llm.fill_in_middle import fill_in_middle, with_restored
from plcgrid.llm.licenses import license_spans
from plcgrid.llm.mixing import mixture
from plcgrid.llm.near_duplicates import near_duplicate_groups
from plcgrid.llm.page_text import page_texts
from plcgrid.llm.quality import quality_verdicts
from plcgrid.llm.resampling import importance_ranks
from plcgrid.llm.sharding import interleaved_shards
from plcgrid.llm.toxicity import held_out, toxicity_scores, train
from plcgrid.llm.urls import ALLOW, BLOCK, url_verdicts
from plcgrid.sources.csv import read_parquet_table

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that a fifth of the labels is held out from."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    model = train(docs, read_parquet_table(spark, sf_dir, "labels"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity_scores(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_parquet_table(spark, sf_dir, "documents"))


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_verdicts(read_parquet_table(spark, sf_dir, "documents"))


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    names = lambda *spans: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(x)["label"] for x in spans]))), ",")
    starts = F.col("phrases")["first"]
    return license_spans(read_parquet_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names("phrases").alias("base_labels"),
        names("phrases", "notices").alias("labels"),
        F.coalesce(F.array_max(F.concat(F.col("phrases")["cover"], F.col("notices")["cover"])), F.lit(0.0)).alias("score"),
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark."""
    found = contamination(*[read_parquet_table(spark, sf_dir, name) for name in ("documents", "benchmark")])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sharding(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document; all shards hold equally many rows, to one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_parquet_table(spark, sf_dir, "documents")
    slim = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "source")
    return interleaved_shards(slim, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mixture of sources takes."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixture(docs).select("row.doc_id", "size", "source_size", "target", taken)


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule and verdict for the address of every page."""
    return url_verdicts(read_parquet_table(spark, sf_dir, "pages"), URL_RULES)


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = page_texts(read_parquet_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def language_identification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a network that a fifth of the documents is held out from."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    apart = held_out(F.col("doc_id"))
    found = language.languages(docs, language.train(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def importance_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likeness of every document to the benchmark's texts, and the rank of the tenth that is drawn by it."""
    return importance_ranks(*[read_parquet_table(spark, sf_dir, name) for name in ("documents", "benchmark")])


def fill_in_middle_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text, and of the text read back from it."""
    made = with_restored(fill_in_middle(read_parquet_table(spark, sf_dir, "documents")))
    digest = lambda name: F.sha2(F.col(name), 256).alias(f"{name}_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output"), digest("restored"))
