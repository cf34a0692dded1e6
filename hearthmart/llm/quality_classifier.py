"""A document quality classifier learned by co-training (Blum and Mitchell 1998).

One logistic model uses content features and the other metadata features
(:mod:`hearthmart.llm.quality_views`). Both are first fitted on a bounded sample of the labels. In
each round both score the whole corpus, and each model's most confident predictions become
pseudo-labelled examples for the other. Both are calibrated on held-out labelled rows, and the
final score multiplies their odds. If the labels also flag abuse, abusive documents are rejected
regardless of quality (:mod:`hearthmart.llm.quality_veto`).
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from hearthmart.functions.sql_text import column
from hearthmart.llm import quality_views
from hearthmart.llm.frames import add_fields, bottom_k_sample
from hearthmart.llm.learning import fit_logistic, sigmoid
from hearthmart.llm.quality_veto import VetoModel, train_veto_model
from hearthmart.llm.words import WORD_PATTERN, measure_texts, text_bytes
from hearthmart.workspace import store

VIEWS = ("content", "metadata")

_HASHED_COLUMNS = {
    "content": quality_views.WORD_BUCKETS,
    "metadata": quality_views.FIELD_BUCKETS,
}
_FEATURES_SCHEMA = pa.schema(dict.fromkeys(VIEWS, pa.binary()))
_PROBABILITY_COLUMNS = ["score", "content_score", "metadata_score", "veto_score"]
_SCORES_SCHEMA = pa.schema(
    dict.fromkeys(_PROBABILITY_COLUMNS, pa.float64()) | {"kept": pa.bool_()}
)
_CANDIDATES_SCHEMA = "key long, content binary, metadata binary, teacher string, label int, margin double"
_CALIBRATION_STRIDE = 3
_PSEUDO_LABEL_WEIGHT = 0.5
_MAX_DEVIATIONS = 6
_MAX_LOGIT = 30

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings.

    ``label`` names the binary label column, and ``fields`` the documents' metadata columns.
    At most ``max_labelled`` labelled documents are used. In each of ``rounds`` rounds each view
    pseudo-labels up to ``per_round`` documents, in the labels' class proportions, whose calibrated
    probability is at least ``confidence``. These limits bound the data collected to the driver.

    ``veto`` names a binary column that flags documents to reject regardless of quality. It is used
    if present in the labels; with ``None`` the decision depends on ``label`` alone.
    """

    label: str = "quality"
    fields: Sequence[str] = ("source", "lang")
    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 400
    confidence: float = 0.9
    seed: int = 0
    veto: str | None = "toxic"


@dataclass(frozen=True)
class ViewModel:
    """A calibrated logistic model on one view's standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    slopes: np.ndarray
    intercept: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive (high-quality) class."""
        z_scores = _standardise(features, self.mean, self.scale)
        return (z_scores * self.slopes).sum(axis=1) + self.intercept


@dataclass(frozen=True)
class QualityModel:
    """The per-view models (empty if there were too few labels) and the ``prior`` log-odds.

    Views are treated as independent evidence, so a confident view outweighs an uncertain one.
    """

    fields: Sequence[str]
    views: dict[str, ViewModel]
    prior: float = 0.0
    pseudo_labels: Sequence[dict[str, int]] = ()
    veto: VetoModel | None = None

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (the probability of high quality), per-view probabilities and ``kept``.

        A document is kept if it scores at least ``threshold`` and its ``veto_score`` is below 0.5.
        Null or wordless texts score 0. Others are scored in full and independently, so duplicate
        rows get the same score. A null field is its own category. Empty input returns no rows.
        """
        return add_fields(docs, self._scores(threshold), _SCORES_SCHEMA.names)

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that :meth:`score` marks as ``kept``, leaving them unchanged."""
        return docs.filter(self._scores(threshold)["kept"])

    def _scores(self, threshold: float) -> Column:
        def score_batch(texts: pa.Array, fields: pa.Array) -> dict[str, np.ndarray]:
            has_word = np.asarray(pc.match_substring_regex(texts, WORD_PATTERN))
            logits = [
                self.views[view].logits(features) if self.views else 0.0
                for view, features in _extract_views(texts, fields).items()
            ]
            joint_logits = np.clip(sum(logits) - self.prior, -_MAX_LOGIT, _MAX_LOGIT)
            score, content, metadata = (
                has_word * sigmoid(z) for z in [joint_logits, *logits]
            )
            veto = self.veto.chances(texts) if self.veto else np.zeros(len(texts))
            keep_mask = (score >= threshold) & (veto < 0.5)
            return dict(
                zip(
                    _SCORES_SCHEMA.names,
                    [score, content, metadata, veto, keep_mask],
                    strict=True,
                )
            )

        return measure_texts(score_batch, _SCORES_SCHEMA, _field_hashes(self.fields))


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a classifier on ``labels`` (``doc_id`` and the label column) and all of ``docs``.

    Null labels and labels of unknown, null or wordless documents are ignored. Documents are
    deduplicated by text and fields and labelled by majority vote (ties are positive). With fewer
    than two examples of either class no view is fitted, and every text with a word scores 0.5.
    """
    veto = None
    if config.veto in labels.columns:
        veto = train_veto_model(
            docs, labels, config.veto, config.max_labelled, config.seed
        )
    features = store(_features(docs, config), "features")
    labelled = _collect_labelled_sample(features, labels, config)
    is_positive = labelled["label"].to_numpy() == 1
    if min(is_positive.sum(), (~is_positive).sum()) < 2:
        _log.warning("Too few labels of one class to learn %s", config.label)
        return QualityModel(config.fields, {}, veto=veto)
    held_out = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % _CALIBRATION_STRIDE
        == 1
    )
    calibration_set = labelled.filter(held_out)
    train_sets = dict.fromkeys(
        VIEWS, _add_weight_column(labelled.filter(~held_out), 1.0)
    )
    models = {
        view: _fit_view(view, train_sets[view], calibration_set) for view in VIEWS
    }
    used_keys = labelled["key"].to_numpy()
    history = []
    quotas = [
        math.ceil(config.per_round * fraction)
        for fraction in (1 - is_positive.mean(), is_positive.mean())
    ]
    for _ in range(config.rounds):
        candidates = _select_most_confident(
            features, models, used_keys, quotas, config.confidence
        )
        if not len(candidates):
            break
        pseudo_labelled = {
            view: candidates.filter(pc.field("teacher") != view) for view in VIEWS
        }
        for view, examples in pseudo_labelled.items():
            examples = _add_weight_column(
                examples.select(labelled.column_names), _PSEUDO_LABEL_WEIGHT
            )
            train_sets[view] = pa.concat_tables(
                [train_sets[view], examples], promote_options="default"
            )
            models[view] = _fit_view(view, train_sets[view], calibration_set)
        used_keys = np.append(used_keys, candidates["key"].to_numpy())
        history.append(
            {view: len(examples) for view, examples in pseudo_labelled.items()}
        )
    prior = math.log(is_positive.sum() / (~is_positive).sum())
    return QualityModel(config.fields, models, prior, history, veto)


def _extract_views(texts: pa.Array, fields: pa.Array) -> dict[str, np.ndarray]:
    return {
        "content": quality_views.content_view(texts),
        "metadata": quality_views.metadata_view(texts, fields),
    }


def _field_hashes(fields: Sequence[str]) -> Column:
    hashes = [xxhash64(lit(name), column(name).cast("string")) for name in fields]
    return array(*hashes).cast("array<long>")


def _features(docs: DataFrame, config: CoTrainingConfig) -> DataFrame:
    """Extract both views of each text that has a word; duplicates share a seeded hash ``key``."""

    def encode_features(texts: pa.Array, fields: pa.Array) -> dict[str, list[bytes]]:
        views = _extract_views(texts, fields)
        return {
            view: [row.tobytes() for row in features]
            for view, features in views.items()
        }

    fields = _field_hashes(config.fields)
    key = xxhash64(lit(config.seed), "text", fields).alias("key")
    views = measure_texts(encode_features, _FEATURES_SCHEMA, fields).alias("views")
    featurised = docs.filter(col("text").rlike(WORD_PATTERN)).select(
        "doc_id", key, views
    )
    return featurised.select("doc_id", "key", "views.*")


def _collect_labelled_sample(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> pa.Table:
    votes = labels.select(
        "doc_id", column(config.label).cast("double").alias("vote")
    ).dropna()
    keyed_votes = features.select("doc_id", "key").join(votes, "doc_id")
    examples = keyed_votes.groupBy("key").agg(
        (avg("vote") >= 0.5).cast("int").alias("label")
    )
    sample = broadcast(
        bottom_k_sample(store(examples, "examples"), "key", config.max_labelled)
    )
    return (
        features.drop("doc_id").join(sample, "key").distinct().toArrow().sort_by("key")
    )


def _add_weight_column(examples: pa.Table, weight: float) -> pa.Table:
    return examples.append_column("weight", [np.full(len(examples), weight)])


def _decode_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = pa.chunked_array([vectors]).combine_chunks()
    return text_bytes(combined)[0].view(np.float16).reshape(len(vectors), -1)


def _standardise(
    features: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.clip((features - mean) / scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS)


def _fit_view(view: str, train_set: pa.Table, calibration_set: pa.Table) -> ViewModel:
    """Fit on ``train_set``, then calibrate on ``calibration_set`` with Platt scaling."""
    features = _decode_matrix(train_set[view]).astype(np.float32)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + np.float32(0.01)
    coefficients, intercept = fit_logistic(
        _standardise(features, mean, scale),
        train_set["label"].to_numpy(),
        train_set["weight"].to_numpy(),
        quality_views.ridge_penalties(features.shape[1], _HASHED_COLUMNS[view]),
    )
    logits = ViewModel(mean, scale, coefficients, intercept).logits(
        _decode_matrix(calibration_set[view])
    )
    is_positive = calibration_set["label"].to_numpy() == 1
    smoothed_labels = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    (platt_scale,), platt_bias = fit_logistic(
        logits[:, None], smoothed_labels, np.ones(len(logits)), 1e-3
    )
    return ViewModel(
        mean, scale, coefficients * platt_scale, intercept * platt_scale + platt_bias
    )


def _select_most_confident(
    features: DataFrame,
    models: dict[str, ViewModel],
    used_keys: np.ndarray,
    quotas: Sequence[int],
    confidence: float,
) -> pa.Table:
    """Select the highest-confidence unused documents in the corpus for each view and class.

    Takes the top-k per batch, then per salted group, to limit the rows in the final ranking.
    """
    min_margin = math.log(confidence / (1 - confidence))

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = np.unique(batch["key"].to_numpy(), return_index=True)
            rows = rows[~np.isin(keys, used_keys)]
            for view, model in models.items():
                logits = model.logits(_decode_matrix(batch[view])[rows])
                for label, margins in enumerate([-logits, logits]):
                    top_indices = np.argsort(-margins, kind="stable")[: quotas[label]]
                    top_indices = top_indices[margins[top_indices] >= min_margin]
                    yield (
                        batch.take(rows[top_indices])
                        .append_column("teacher", pa.repeat(view, len(top_indices)))
                        .append_column(
                            "label",
                            pa.array(np.full(len(top_indices), label, np.int32)),
                        )
                        .append_column("margin", pa.array(margins[top_indices]))
                    )

    candidates = (
        features.drop("doc_id")
        .mapInArrow(select_candidates, _CANDIDATES_SCHEMA)
        .distinct()
    )
    for salt in (pmod("key", lit(256)), lit(0)):
        window = Window.partitionBy("teacher", "label", salt).orderBy(
            desc("margin"), "key"
        )
        ranked = candidates.withColumn("place", row_number().over(window))
        candidates = ranked.filter(col("place") <= max(quotas))
    selected = candidates.filter(col("place") <= lit(list(quotas))[col("label")])
    return selected.toArrow().sort_by([("key", "ascending"), ("teacher", "ascending")])
