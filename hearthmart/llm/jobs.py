"""Jobs that apply each operator to the ``documents`` table in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from hearthmart.llm.compression_rules import CompressionRules, apply_rules, learn_bands
from hearthmart.llm.decontamination import flag_contaminated
from hearthmart.llm.frames import filter_by_ids
from hearthmart.llm.language_id import train_language_classifier
from hearthmart.llm.mixing import Mixture, plan_mix
from hearthmart.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from hearthmart.llm.pii_surrogates import replace_pii
from hearthmart.llm.pseudo_likelihood import train_masked_model
from hearthmart.llm.quality_classifier import co_train
from hearthmart.llm.sharding import shuffle_into_shards
from hearthmart.llm.words import word_count
from hearthmart.sources.tables import read_table

TRAINING_MIXTURE = Mixture(weights=(3, 1, 2), budget=1.5, max_passes=2)
SHARDS = 24
BAND_MARGIN = 0.02
PII_KEY_SETTING = "spark.hearthmart.pii.secret"

_RECORD_HEADER_BYTES = 8
_DEMO_PII_KEY = "public key for trial runs"

_log = logging.getLogger(__name__)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier co-trained on ``labels``.

    A document is ``kept`` if it is likely to be high quality and unlikely to be toxic.
    """
    docs = read_table(spark, data_dir, "documents")
    scored = co_train(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select(
        "doc_id", "score", "kept", "content_score", "metadata_score", "veto_score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item and report which parts of it matched."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, similarity: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words, similarity))


def source_mix(
    spark: SparkSession, data_dir: str, mixture: Mixture = TRAINING_MIXTURE
) -> DataFrame:
    """Compute how many words each document contributes to the source mix, including repeats."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), word_count(), mixture)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding a ``held_out`` quarter from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", coalesce(is_held_out, lit(False)))
    model = train_language_classifier(docs.filter(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a masked language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return train_masked_model(docs).score(docs)


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """List each document's shard, slot, stored size and checksum.

    Size and checksum are computed from the text after the shuffle. Shards are balanced by row
    count, as recorded in ``law``. Changing the shard count reshuffles all rows, so ``grown_shard``
    is always null.
    """
    size = coalesce(octet_length("text").cast("long"), lit(0)) + _RECORD_HEADER_BYTES
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents"), num_shards
    ).select(
        "doc_id",
        size.alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against word-count and compression-ratio rules.

    Document and chunk thresholds are learned from all texts marked high quality in ``labels``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    high_quality_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    rules = CompressionRules(
        learn_bands(filter_by_ids(docs, high_quality_ids), margin=BAND_MARGIN)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_rules(docs, rules)
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "ratio"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogate values.

    The key is read from the session's ``spark.hearthmart.pii.secret``. If it is unset, a publicly
    known demo key is used, which still removes the PII but lets anyone verify a guessed original.
    """
    key = spark.conf.get(PII_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set; surrogates are made with a public key", PII_KEY_SETTING
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_pii(docs, key or _DEMO_PII_KEY)
