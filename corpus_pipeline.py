"""Pipeline that converts raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. Every stage except the
last preserves the input columns, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthmart.llm.decontamination import drop_contaminated
from hearthmart.llm.jobs import SHARDS, TRAINING_MIXTURE
from hearthmart.llm.mixing import mix_sources
from hearthmart.llm.near_duplicates import drop_near_duplicates
from hearthmart.llm.quality_classifier import co_train
from hearthmart.llm.sharding import shuffle_into_shards
from hearthmart.llm.words import word_count
from hearthmart.sources.tables import read_table
from hearthmart.workspace import store


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, toxic, null and zero-word texts with the co-trained classifier."""
    return co_train(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest ID in each group and one row per ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; documents with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, excluding zero-word documents."""
    return mix_sources(docs, word_count(), TRAINING_MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a unique random ``(shard, segment, slot)``."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
