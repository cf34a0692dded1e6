"""Language identification with a byte-level convolutional network.

Each text is lowercased and split into overlapping fixed-size byte windows. The network
(:mod:`hearthmart.llm.byte_network`) classifies every window, and the probabilities are combined by
soft voting, weighted by each window's letter count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    substring,
    xxhash64,
)

from hearthmart.llm.byte_network import PADDING, ByteNetwork
from hearthmart.llm.frames import add_fields
from hearthmart.llm.words import (
    lengths_to_offsets,
    measure_texts,
    positions_within_runs,
    sanitise_text,
    text_bytes,
)
from hearthmart.workspace import store

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})
_EXCERPT_WINDOWS = 2


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Network architecture and training hyperparameters, sized for a handful of languages.

    One seeded excerpt of about two windows is extracted per labelled document. Up to
    ``max_excerpts``, balanced across languages, are collected and used for ``steps`` gradient steps.
    """

    window_bytes: int = 128
    widths: Sequence[int] = (1, 2, 3, 4)
    filters: int = 8
    embedding: int = 8
    max_excerpts: int = 20_000
    steps: int = 600
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier; ``network`` is None if there was no usable training data."""

    languages: Sequence[str]
    network: ByteNetwork | None
    plan: LanguageTrainingConfig

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its vote share, ``score``, using only the full ``text``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if no
        language was learned. Ties go to the first language in code-point order. Rows are scored
        independently, so duplicates get the same prediction and no shuffle is needed. Empty input
        returns no rows.
        """
        return add_fields(
            docs,
            measure_texts(self._vote, _PREDICTION_SCHEMA),
            _PREDICTION_SCHEMA.names,
        )

    def _vote(self, texts: pa.Array) -> dict[str, Sequence]:
        if self.network is None:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows, counts = _build_windows(texts, self.plan)
        weights = _letter_bytes(windows)[:, None] + 1e-3
        votes = np.add.reduceat(
            self.network.probabilities(windows) * weights,
            lengths_to_offsets(counts)[:-1],
        )
        has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER))
        predicted_index = np.where(
            has_letter, votes.argmax(axis=1), len(self.languages)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                predicted_index
            ),
            "score": has_letter * votes.max(axis=1) / votes.sum(axis=1),
        }


def train_language_classifier(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are ignored, and duplicates count once. Training is
    deterministic for the same rows and seed, regardless of partitioning.
    """
    sample = _sample_excerpts(docs, config)
    if not len(sample):
        return LanguageModel((), None, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, counts = _build_windows(sample["excerpt"].combine_chunks(), config)
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork.untrained(
        len(languages), config.widths, config.filters, config.embedding, rng
    )
    letter_counts = _letter_bytes(windows)
    train_mask = (positions_within_runs(counts) == 0) | (
        letter_counts > config.window_bytes // 4
    )
    network.train(
        windows[train_mask], np.repeat(labels, counts)[train_mask], config.steps, rng
    )
    return LanguageModel(languages.tolist(), network, config)


def _sample_excerpts(docs: DataFrame, config: LanguageTrainingConfig) -> pa.Table:
    length = _EXCERPT_WINDOWS * config.window_bytes
    text_hash = xxhash64(lit(config.seed), "text")
    start = 1 + pmod(text_hash, greatest(F.length("text") - length + 1, lit(1)))
    excerpt = substring(sanitise_text(), start.cast("int"), length)
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    excerpts = labelled.select(
        "lang", text_hash.alias("draw"), excerpt.alias("excerpt")
    ).distinct()
    excerpts = store(excerpts, "excerpts")
    lang_counts = dict(excerpts.groupBy("lang").count().collect())
    fractions = [
        config.max_excerpts / len(lang_counts) / count for count in lang_counts.values()
    ]
    fraction_by_lang = map_from_arrays(lit(list(lang_counts)), lit(fractions)).cast(
        "map<string, double>"
    )
    sampled = excerpts.filter(
        col("draw") / 2.0**64 + 0.5 <= fraction_by_lang[col("lang")]
    )
    unbiased_order = xxhash64("draw"), "lang"
    return sampled.orderBy(*unbiased_order).limit(config.max_excerpts).toArrow()


def _build_windows(
    texts: pa.Array, config: LanguageTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows and the number of windows per text.

    Windows overlap enough to cover every convolution filter position.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    stride = config.window_bytes - max(config.widths) + 1
    counts = np.maximum(-(-np.diff(offsets) // stride), 1)
    starts = np.repeat(offsets[:-1], counts) + stride * positions_within_runs(counts)
    padded = np.append(data, np.full(config.window_bytes, PADDING, np.uint8))
    windows = sliding_window_view(padded, config.window_bytes)[starts]
    remaining_bytes = np.repeat(offsets[1:], counts) - starts
    windows[np.arange(config.window_bytes) >= remaining_bytes[:, None]] = PADDING
    return windows, counts


def _letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Approximate each lowercased window's letter count by counting a-z and non-ASCII bytes."""
    is_ascii_letter = (windows >= ord("a")) & (windows <= ord("z"))
    return (is_ascii_letter | (windows >= 0x80) & (windows != PADDING)).sum(axis=1)
