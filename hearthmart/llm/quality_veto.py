"""Quality veto that rejects abusive documents regardless of how well they are written.

A few insults barely affect the averaged features in :mod:`hearthmart.llm.quality_views`, so abuse
is learned at the word level. A *marker* is a word that occurs almost exclusively in flagged
documents. A logistic regression model scores each text from its markers and its length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    xxhash64,
)

from hearthmart.functions.sql_text import column
from hearthmart.llm.frames import add_fields, bottom_k_sample
from hearthmart.llm.learning import fit_logistic, sigmoid
from hearthmart.llm.words import Words, to_list_array, measure_texts
from hearthmart.workspace import store

MAX_MARKERS = 50_000

_MIN_HITS = 3
_MIN_ODDS_RATIO = 20
_PENALTY = 0.1
_WORDS_SCHEMA = pa.schema({"words": pa.list_(pa.string())})
_EVIDENCE_SCHEMA = pa.schema(
    dict.fromkeys(["weight", "markers", "length"], pa.float64())
)


@dataclass(frozen=True)
class Markers:
    """Marker ``words`` with their flagged (``hits``) and unflagged (``misses``) example counts."""

    words: pa.Array
    hits: np.ndarray
    misses: np.ndarray
    flagged_share: float

    def evidence(
        self, texts: pa.Array, flagged: np.ndarray | None = None
    ) -> np.ndarray:
        """Return log-scaled features per text: total marker weight, marker count and word count.

        For training examples, pass their labels as ``flagged`` to use leave-one-out counts. This
        avoids label leakage by scoring each example as if it were unseen.
        """
        tokens = Words.bare(texts)
        vocab_to_marker = (
            pc.index_in(tokens.vocabulary, self.words).fill_null(-1).to_numpy()
        )
        text_ids, marker_ids = _distinct_per_text(tokens, vocab_to_marker)
        hits = self.hits[marker_ids]
        misses = self.misses[marker_ids]
        if flagged is not None:
            hits = hits - flagged[text_ids]
            misses = misses - ~flagged[text_ids]
        ratio = _odds_ratio(hits, misses, self.flagged_share)
        is_marker = (hits >= _MIN_HITS) & (ratio >= _MIN_ODDS_RATIO)
        marker_weight = np.bincount(
            text_ids[is_marker], np.log(ratio[is_marker]), len(texts)
        )
        marker_count = tokens.count_by_text(text_ids[is_marker])
        return np.log1p(np.column_stack([marker_weight, marker_count, tokens.counts]))


@dataclass(frozen=True)
class VetoModel:
    """Logistic regression model over the features computed by ``markers``."""

    markers: Markers
    slopes: np.ndarray
    intercept: float

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is flagged, or 0 if it has no markers."""
        features = self.markers.evidence(texts)
        return (features[:, 0] > 0) * sigmoid(
            (features * self.slopes).sum(axis=1) + self.intercept
        )


def train_veto_model(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labelled: int, seed: int = 0
) -> VetoModel | None:
    """Train a model to predict the 0/1 ``label_col`` from at most ``max_labelled`` documents.

    Null labels, ids and texts are ignored. Identical texts are deduplicated into one example,
    labelled by majority vote. Returns None if either class is missing or no markers are found.
    Only the ``MAX_MARKERS`` most frequent markers and three features per example are collected to
    the driver.
    """
    examples = store(
        _sample_examples(docs, labels, label_col, max_labelled, seed), "veto_examples"
    )
    flagged_share = examples.agg(avg(col("flagged").cast("double"))).first()[0]
    if flagged_share in (None, 0, 1):
        return None
    markers = _find_markers(examples, flagged_share)
    if not len(markers.words):
        return None

    def featurise(texts: pa.Array, flagged: pa.Array) -> dict[str, np.ndarray]:
        return dict(
            zip(_EVIDENCE_SCHEMA.names, markers.evidence(texts, np.asarray(flagged)).T)
        )

    features_df = add_fields(
        examples,
        measure_texts(featurise, _EVIDENCE_SCHEMA, col("flagged")),
        _EVIDENCE_SCHEMA.names,
    )
    grouped = features_df.groupBy(*_EVIDENCE_SCHEMA.names, "flagged").count().toArrow()
    grouped = grouped.sort_by([(name, "ascending") for name in grouped.column_names])
    *features, flagged, counts = (
        values.to_numpy().astype(np.float64) for values in grouped.columns
    )
    return VetoModel(
        markers, *fit_logistic(np.column_stack(features), flagged, counts, _PENALTY)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int, seed: int
) -> DataFrame:
    votes = labels.select(
        "doc_id", column(label_col).cast("double").alias("vote")
    ).dropna()
    mean_votes = votes.groupBy("doc_id").agg(avg("vote").alias("vote"))
    matched_votes = mean_votes.join(docs.select("doc_id"), "doc_id", "left_semi")
    hashed_votes = store(
        matched_votes.withColumn("draw", xxhash64(lit(seed), "doc_id")), "veto_votes"
    )
    sample = broadcast(bottom_k_sample(hashed_votes, "draw", limit))
    texts = docs.select("doc_id", "text").dropna().join(sample, "doc_id")
    return texts.groupBy("text").agg((avg("vote") > 0.5).alias("flagged"))


def _find_markers(examples: DataFrame, flagged_share: float) -> Markers:
    """Find words that qualify as markers, or would if one unflagged example were left out."""

    def extract_distinct_words(texts: pa.Array) -> dict[str, pa.Array]:
        tokens = Words.bare(texts)
        encoded = tokens.vocabulary.dictionary_encode()
        text_ids, word_ids = _distinct_per_text(tokens, encoded.indices.to_numpy())
        return {
            "words": to_list_array(
                encoded.dictionary.take(word_ids), text_ids, len(texts)
            )
        }

    words = explode(
        measure_texts(extract_distinct_words, _WORDS_SCHEMA)["words"]
    ).alias("word")
    hits, misses, flagged = map(col, ["hits", "misses", "flagged"])
    max_ratio = _odds_ratio(hits, greatest(misses - 1, lit(0)), flagged_share)
    candidates = (
        examples.select("flagged", words)
        .groupBy("word")
        .agg(count_if(flagged).alias("hits"), count_if(~flagged).alias("misses"))
        .filter((hits >= _MIN_HITS) & (max_ratio >= _MIN_ODDS_RATIO))
        .orderBy(hits.desc(), "word")
        .limit(MAX_MARKERS)
        .toArrow()
    )
    counts = (candidates[name].to_numpy() for name in ("hits", "misses"))
    return Markers(candidates["word"].combine_chunks(), *counts, flagged_share)


def _odds_ratio[Counts](hits: Counts, misses: Counts, flagged_share: float) -> Counts:
    """Return a word's flag odds over the prior odds, smoothed by one pseudocount at the prior."""
    return (hits / flagged_share + 1) / (misses / (1 - flagged_share) + 1)


def _distinct_per_text(
    tokens: Words, vocab_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, code) pairs from one code per vocabulary entry, skipping -1."""
    token_codes = vocab_codes[tokens.ids]
    pairs = np.unique((tokens.owner << 32 | token_codes)[token_codes >= 0])
    return pairs >> 32, pairs & 0xFFFFFFFF
