"""A training corpus from raw documents: quality, near duplicates, benchmark text, source mix, token files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulgeo.llm.decontamination import drop_contaminated
from haulgeo.llm.mixing import mixed_documents
from haulgeo.llm.quality import keep_accepted, trusted_documents
from haulgeo.llm.simhash import drop_near_duplicates
from haulgeo.llm.staging import stage
from haulgeo.llm.token_files import encode_documents


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that a language model of trusted text finds too surprising for their language."""
    return keep_accepted(docs, trusted_documents(spark, source_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops all but one document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that repeat phrases of benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draws and repeats documents until each source has its share; a document taken twice is two rows."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Writes token files in id order and returns each document's place in them."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies ``STAGES`` to the documents of ``source_dir``, each on all that the one before kept."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
