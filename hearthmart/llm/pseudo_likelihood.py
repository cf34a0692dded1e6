"""Score documents by masked pseudo-likelihood (Salazar et al. 2020) with a corpus-trained model.

Each word's surface form is predicted from its left and right context, and a document's score is
the sum of these log-probabilities. The network (:mod:`hearthmart.llm.window_network`) has one
token per frequent word and one per *class* of rare words with a similar suffix and prefix. The
number of classes grows with the corpus, and each is embedded and predicted like a frequent word.
A class's probability is split among its words in proportion to their counts.

Word counts cover the full vocabulary and stay in a distributed table. Training covers all
positions: each task trains a model replica on its own shard, and the weights are then averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from hearthmart.llm.window_network import WindowNetwork
from hearthmart.llm.words import (
    Words,
    to_list_array,
    hash_strings,
    measure_texts,
    positions_within_runs,
    sanitise_text,
    splitmix64,
    iter_batch_slices,
    text_bytes,
)
from hearthmart.workspace import store

_FIXED_POINT_SCALE = 2.0**24
_EXAMPLES_PER_ROW = 4_096
_WEIGHTS_PER_ROW = 1_024
_KEY_BYTES, _KEY_HASH_BITS = 5, 14
_SCORES_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "known_part": pa.float64(),
        "unlisted": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class MaskedTrainingConfig:
    """Model architecture and training hyperparameters.

    The context is ``reach`` words on each side. The top ``network_words`` words get dedicated
    tokens, and the N occurrences of other words are split into about sqrt(N) classes. Each of the
    ``epochs`` masks every word once and has ``rounds`` rounds of parameter averaging, in which a
    task trains on about ``task_examples`` examples per ``network_words`` vocabulary tokens. Counts
    of the top ``listed_words`` words are sent to tasks and the rest are joined; this cutoff does
    not affect scores.
    """

    reach: int = 2
    network_words: int = 4_096
    embedding: int = 16
    hidden: int = 24
    epochs: int = 1
    rounds: int = 3
    rate: float = 0.005
    task_examples: int = 500_000
    listed_words: int = 500_000
    seed: int = 0


@dataclass(frozen=True)
class WordList:
    """Ranks and counts of the most frequent words, sorted by hash, plus counts for all tokens.

    A rank below ``own_tokens`` is the word's token id. Any other word, listed or not, maps to the
    token of the class containing its spelling key; ``cuts`` holds the class boundaries.
    """

    hashes: np.ndarray
    ranks: np.ndarray
    log_counts: np.ndarray
    own_tokens: int
    cuts: np.ndarray
    token_counts: np.ndarray

    @property
    def token_type(self) -> np.dtype:
        """The smallest dtype that fits all token ids, including the padding token."""
        return np.min_scalar_type(len(self.token_counts))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each vocabulary entry's hash and its index in the list, or -1 if absent."""
        hashes = hash_strings(words.vocabulary).view(np.int64)
        indices = _searchsorted_by_key(self.hashes, hashes, "left")
        is_listed = indices < len(self.hashes)
        is_listed[is_listed] = self.hashes[indices[is_listed]] == hashes[is_listed]
        return hashes, np.where(is_listed, indices, -1)

    def tokens(
        self, words: Words, hashes: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return each vocabulary entry's token id, given the output of :meth:`find`."""
        ranks = _take_or_default(self.ranks, indices, self.own_tokens)
        classes = _searchsorted_by_key(
            self.cuts, spelling_keys(words.vocabulary, hashes), "right"
        )
        return np.where(ranks < self.own_tokens, ranks, self.own_tokens + classes)

    def padded(
        self, words: Words, tokens: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token sequence with padding around each text, and each word's window offset."""
        window_starts = np.arange(len(words.ids)) + radius * words.owner
        length = len(window_starts) + radius * (len(words.counts) + 2)
        padded = np.full(length, len(self.token_counts), self.token_type)
        padded[window_starts + radius] = tokens[words.ids]
        return padded, window_starts


@dataclass(frozen=True)
class MaskedModel:
    """A trained network with the word counts of its corpus."""

    network: WindowNetwork
    word_list: WordList
    counts: DataFrame
    reach: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` per row.

        Texts are scored in full, and out-of-vocabulary words get a count of 1. A null or wordless
        text has log-likelihood 0 and null perplexity. Rows with null or duplicate ids are scored
        normally, other columns are ignored, and empty input returns no rows.
        """
        network = self.network
        word_list = self.word_list
        radius = self.reach

        def score_batch(texts: pa.Array) -> dict:
            words = Words.of(texts)
            hashes, indices = word_list.find(words)
            tokens = word_list.tokens(words, hashes, indices)
            in_class_log_probs = _take_or_default(
                word_list.log_counts, indices, 0
            ) - np.log(word_list.token_counts[tokens])
            padded, starts = word_list.padded(words, tokens, radius)
            log_probs = network.log_probabilities(
                sliding_window_view(padded, 2 * radius + 1)[starts]
            )
            log_probs += in_class_log_probs[words.ids]
            is_unlisted = (indices < 0)[words.ids]
            doc_indices = words.owner[is_unlisted]
            return {
                "n_tokens": words.counts,
                "known_part": np.bincount(words.owner, log_probs, len(texts)),
                "unlisted": to_list_array(
                    hashes[words.ids[is_unlisted]], doc_indices, len(texts)
                ),
            }

        scored = docs.select(
            "doc_id", measure_texts(score_batch, _SCORES_SCHEMA).alias("scores")
        )
        row_id = monotonically_increasing_id().alias("row")
        scored = store(scored.select(row_id, "doc_id", "scores.*"), "scores")
        fixed_point_log_count = F.round(log("count") * _FIXED_POINT_SCALE).cast("long")
        corrections = (
            scored.select("row", explode("unlisted").alias("word"))
            .join(self.counts.filter("count > 1").hint("shuffle_hash"), "word", "left")
            .groupBy("row")
            .agg(
                (F.sum(fixed_point_log_count) / _FIXED_POINT_SCALE).alias("correction")
            )
        )
        log_likelihood = col("known_part") + coalesce("correction", lit(0.0))
        return scored.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            exp(-try_divide(log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
        )


def train_masked_model(
    docs: DataFrame, config: MaskedTrainingConfig = MaskedTrainingConfig()
) -> MaskedModel:
    """Count the words in the ``text`` column and train on every word of every document.

    Null texts are treated as empty. Duplicates contribute to the counts but are deduplicated for
    training. If the corpus has no words, the model assigns every word probability 1. Weights are
    deterministic for the same texts and seed, regardless of partitioning.
    """
    texts = docs.select(sanitise_text().alias("text"))
    counts = store(_count_words(texts), "words")
    total = counts.agg(F.sum("count")).first()[0] or 0
    word_list = _build_word_list(counts, total, config)
    network = WindowNetwork.untrained(
        word_list.token_counts,
        config.reach,
        config.embedding,
        config.hidden,
        config.seed,
    )
    examples = store(
        _build_masked_examples(texts, word_list, config), "examples", "round"
    )
    # Scale shard size with the network so the weights to average stay proportional to corpus size.
    shard_size = config.task_examples * max(
        1, len(word_list.token_counts) / (config.network_words + 1)
    )
    n_tasks = math.ceil(total / config.rounds / shard_size)
    n_steps = config.epochs * config.rounds if total else 0
    for step in range(n_steps):
        round_examples = examples.filter(col("round") == step % config.rounds)
        learning_rate = config.rate * (1 - step / n_steps)
        network = _train_and_average(
            network, round_examples, word_list.token_type, n_tasks, learning_rate, step
        )
    return MaskedModel(network, word_list, counts, config.reach)


def spelling_keys(vocabulary: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Return integer sort keys that order words by last byte, then leading bytes, then hash.

    Words with close keys tend to share punctuation, case and language, which context can predict.
    """
    data, bounds = text_bytes(vocabulary)
    starts, stops = bounds[:-1], bounds[1:]
    keys = data[stops - 1].astype(np.int64)
    for offset in range(_KEY_BYTES):
        positions = starts + offset
        keys = keys << 8 | data.take(positions, mode="clip") * (positions < stops)
    return keys << _KEY_HASH_BITS | hashes & (2**_KEY_HASH_BITS - 1)


def _searchsorted_by_key(
    sorted_values: np.ndarray, keys: np.ndarray, side: str
) -> np.ndarray:
    """Run ``searchsorted`` in ascending key order for better cache locality."""
    order = keys.argsort()
    indices = np.empty(len(keys), np.intp)
    indices[order] = sorted_values.searchsorted(keys.take(order), side)
    return indices


def _take_or_default(
    values: np.ndarray, indices: np.ndarray, default: float
) -> np.ndarray:
    result = np.full(len(indices), default, values.dtype)
    result[indices >= 0] = values[indices[indices >= 0]]
    return result


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][rows]
        for batch in batches
        for rows in iter_batch_slices(batch["text"])
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_slice(text_slice: pa.Array) -> pa.Table:
        words = Words.of(text_slice)
        hashes = hash_strings(words.vocabulary).view(np.int64)
        keys = spelling_keys(words.vocabulary, hashes)
        return pa.table({"word": hashes, "key": keys, "count": np.bincount(words.ids)})

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_counts = pa.concat_tables(
                map(count_slice, _iter_text_slices([batch]))
            )
            by_word = slice_counts.group_by("word", use_threads=False)
            batch_counts = by_word.aggregate([("key", "min"), ("count", "sum")])
            yield from batch_counts.rename_columns(
                ["word", "key", "count"]
            ).to_batches()

    partial_counts = texts.mapInArrow(count_batches, "word long, key long, count long")
    return partial_counts.groupBy("word").agg(
        F.min("key").alias("key"), F.sum("count").alias("count")
    )


def _build_word_list(
    counts: DataFrame, total: int, config: MaskedTrainingConfig
) -> WordList:
    top_k = max(config.listed_words, config.network_words)
    frequent_words = counts.filter(col("count") >= _min_count_threshold(counts, top_k))
    top_words = frequent_words.orderBy(desc("count"), "word").limit(top_k).toArrow()
    hashes = top_words["word"].to_numpy()
    top_counts = top_words["count"].to_numpy()
    n_word_tokens = min(config.network_words, len(top_words))
    rare_words = counts
    if n_word_tokens:
        cutoff_count = int(top_counts[n_word_tokens - 1])
        cutoff_hash = int(hashes[n_word_tokens - 1])
        loses_tiebreak = (col("count") == cutoff_count) & (col("word") > cutoff_hash)
        rare_words = counts.filter((col("count") < cutoff_count) | loses_tiebreak)
    boundaries, class_counts = _build_word_classes(
        rare_words, total - int(top_counts[:n_word_tokens].sum())
    )
    ranks = np.argsort(hashes)
    token_counts = np.append(top_counts[:n_word_tokens], class_counts)
    log_counts = np.log(top_counts[ranks])
    return WordList(
        hashes[ranks],
        ranks.astype(np.int32),
        log_counts,
        n_word_tokens,
        boundaries,
        token_counts,
    )


def _build_word_classes(counts: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Return boundary keys and counts for word classes of about sqrt(total) occurrences each.

    Boundary words are sampled by hash, with probability proportional to their count. A word frequent
    enough to fill a class gets a singleton class. Empty classes get a count of 1.
    """
    fill_ratio = col("count") / math.sqrt(max(total, 1))
    boundary_words = counts.filter(xxhash64("word") / 2.0**64 + 0.5 <= fill_ratio)
    boundary_table = boundary_words.select(
        "key", (fill_ratio >= 1).alias("alone")
    ).toArrow()
    keys = boundary_table["key"].to_numpy()
    boundaries = np.union1d(keys, keys[boundary_table["alone"].to_numpy()] + 1)

    @arrow_udf("long")
    def assign_class(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, keys.to_numpy(), "right"))

    sums = (
        counts.select(assign_class("key").alias("class"), "count")
        .groupBy("class")
        .sum("count")
    )
    classes, observed_counts = (column.to_numpy() for column in sums.toArrow().columns)
    class_counts = np.ones(len(boundaries) + 1, np.int64)
    class_counts[classes] = observed_counts
    return boundaries, class_counts


def _min_count_threshold(counts: DataFrame, top_k: int) -> int:
    """Return a power-of-two cutoff that keeps the ``top_k`` words, to avoid sorting the long tail."""
    histogram = counts.groupBy(floor(log2("count"))).agg(count("*")).collect()
    cumulative_words = 0
    for exponent, n_words in sorted(histogram, reverse=True):
        cumulative_words += n_words
        if cumulative_words >= top_k:
            return 2**exponent
    return 1


def _build_masked_examples(
    texts: DataFrame, word_list: WordList, config: MaskedTrainingConfig
) -> DataFrame:
    """Pack each text into ``examples``, keyed by a hash (``draw``) that sets round, task and order.

    Each row holds a token sequence whose sliding windows are the examples, one centred on each word.
    Rows from duplicate texts are deduplicated to avoid skewing a single task.
    """

    def pack_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_slice in _iter_text_slices(batches):
            words = Words.of(text_slice)
            salts = splitmix64(hash_strings(text_slice) + np.uint64(config.seed))
            tokens = word_list.tokens(words, *word_list.find(words))
            padded, starts = word_list.padded(words, tokens, config.reach)
            positions = positions_within_runs(words.counts)
            chunk_offsets = np.flatnonzero(positions % _EXAMPLES_PER_ROW == 0)
            stops = (
                starts[chunk_offsets]
                + np.diff(chunk_offsets, append=len(positions))
                + 2 * config.reach
            )
            packed = [
                padded[a:b].tobytes()
                for a, b in zip(starts[chunk_offsets], stops, strict=True)
            ]
            shuffle_keys = splitmix64(
                salts[words.owner[chunk_offsets]]
                + positions[chunk_offsets].view(np.uint64)
            )
            columns = [shuffle_keys.view(np.int64), pa.array(packed, pa.binary())]
            yield pa.record_batch(columns, ["draw", "examples"])

    examples = texts.mapInArrow(pack_examples, "draw long, examples binary").distinct()
    return examples.withColumn("round", pmod("draw", lit(config.rounds)))


def _unpack_windows(packed: pa.Array, dtype: np.dtype, width: int) -> np.ndarray:
    """Return the sliding windows of ``width`` tokens within each packed sequence."""
    data, bounds = text_bytes(packed)
    bounds = bounds // dtype.itemsize
    window_counts = np.diff(bounds) - width + 1
    starts = np.repeat(bounds[:-1], window_counts) + positions_within_runs(
        window_counts
    )
    return sliding_window_view(data.view(dtype), width)[starts]


def _train_and_average(
    network: WindowNetwork,
    examples: DataFrame,
    dtype: np.dtype,
    n_tasks: int,
    learning_rate: float,
    seed: int,
) -> WindowNetwork:
    """Train one replica per task and average the weights in fixed point for order independence."""
    width = len(network.weights["hidden"]) // network.weights["embedding"].shape[1] + 1

    def train_replica(shard: pa.Table) -> pa.Table:
        windows = _unpack_windows(
            shard.sort_by("draw")["examples"].combine_chunks(), dtype, width
        )
        replica = network.with_flat(network.flat())
        replica.train(
            windows.take(np.random.default_rng(seed).permutation(len(windows)), axis=0),
            learning_rate,
        )
        flat_weights = replica.flat()
        starts = np.arange(0, len(flat_weights), _WEIGHTS_PER_ROW)
        chunks = [chunk.tobytes() for chunk in np.split(flat_weights, starts[1:])]
        return pa.table({"start": starts, "weights": chunks})

    def average_weights(chunks: pa.Table) -> pa.Table:
        values = text_bytes(chunks["weights"].combine_chunks())[0].view(np.float32)
        fixed_point = np.rint(
            values.reshape(len(chunks), -1) * _FIXED_POINT_SCALE
        ).astype(np.int64)
        mean = (fixed_point.sum(axis=0) / len(chunks) / _FIXED_POINT_SCALE).astype(
            np.float32
        )
        return pa.table({"start": chunks["start"][:1], "weights": [mean.tobytes()]})

    schema = "start long, weights binary"
    sharded = examples.withColumn(
        "task", pmod(xxhash64("draw"), lit(n_tasks)).cast("int")
    )
    replicas = (
        sharded.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(train_replica, schema)
    )
    averaged = (
        replicas.groupBy("start")
        .applyInArrow(average_weights, schema)
        .toArrow()
        .sort_by("start")
    )
    weights = np.frombuffer(b"".join(averaged["weights"].to_pylist()), np.float32)
    return network.with_flat(weights) if len(weights) else network
