"""Texts as NumPy arrays inside a task: their bytes, their words, and hashes of runs of words.

A word is a run of anything but the six ASCII white-space characters.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_ROW_BYTES = 256
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_KARP_RABIN_BASE = np.uint64(0x9E3779B97F4A7C15)


def sanitise_text(text: Column | str = "text") -> Column:
    """A text as Arrow needs it: null is empty, and bytes that are no UTF-8 become U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch between rows into runs of about ``SLICE_BYTES``, which bounds working memory."""
    filled = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def measure_texts(
    measure: Callable[..., Mapping[str, Any]], schema: pa.Schema, *others: Column
) -> Column:
    """A struct per row from ``measure(texts, *others)``, which gives an array per field.

    Only the column ``text`` and ``others`` travel to Python, where they are measured in slices.
    """

    def measure_slice(*columns: pa.Array) -> pa.Array:
        values = measure(*columns)
        arrays = [pa.array(values[field.name], field.type) for field in schema]
        return pa.StructArray.from_arrays(arrays, fields=list(schema))

    @arrow_udf(from_arrow_schema(schema))
    def measure_batch(*columns: pa.Array) -> pa.Array:
        parts = (
            [values[rows] for values in columns]
            for rows in iter_batch_slices(columns[0])
        )
        return pa.concat_arrays([measure_slice(*part) for part in parts])

    return measure_batch(sanitise_text(), *others)


def word_count() -> Column:
    """The number of words in the column ``text``; null has none."""

    def count(texts: pa.Array) -> dict[str, np.ndarray]:
        _, owner = _split_words(texts)
        return {"words": np.bincount(owner, minlength=len(texts))}

    return measure_texts(count, pa.schema({"words": pa.int64()}))["words"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and where each starts, plus the total."""
    packed = texts.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start when laid end to end, plus the total."""
    return np.concatenate([[0], np.cumsum(counts)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of the runs of the given lengths."""
    bounds = lengths_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def to_list_array(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.Array:
    """A list per row, from values that are sorted by the row that owns them."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(owner, minlength=rows)), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map in which each input bit moves all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string: the sum of its scrambled lanes of eight bytes."""
    data, bounds = text_bytes(strings)
    lane_counts = np.diff(bounds) // 8 + 1
    offsets = 8 * positions_within_runs(lane_counts)
    filled = np.minimum(np.repeat(np.diff(bounds), lane_counts) - offsets, 8)
    lane_at = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lanes = (
        lane_at[np.repeat(bounds[:-1], lane_counts) + offsets] & _LOW_BYTE_MASKS[filled]
    )
    marks = splitmix64(lanes ^ splitmix64((offsets + filled + 1).view(np.uint64)))
    return np.add.reduceat(marks, lengths_to_offsets(lane_counts)[:-1])


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash, modulo 2^64, of every run of ``width`` unsigned 64-bit tokens.

    The rolling update is done for all positions at once as a difference of prefix sums, so the
    cost does not depend on ``width``.
    """
    windows = len(tokens) - width + 1
    if windows <= 0:
        return np.empty(0, np.uint64)
    inverse = np.uint64(pow(int(_KARP_RABIN_BASE), -1, 1 << 64))
    prefixes = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * np.cumprod(np.full(len(tokens), _KARP_RABIN_BASE)), out=prefixes[1:]
    )
    return (prefixes[width:] - prefixes[:windows]) * np.cumprod(
        np.full(windows, inverse)
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    real = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(real), pc.list_parent_indices(pieces).filter(real).to_numpy()


@dataclass(frozen=True)
class Words:
    """The words of some texts, end to end.

    Word ``i`` is ``vocabulary[ids[i]]`` and stands in text ``owner[i]``; ``counts`` has each
    text's number of words. Work on spellings is done once per entry of the vocabulary.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, none of them null."""
        words, owner = _split_words(texts)
        encoded = words.dictionary_encode()
        counts = np.bincount(owner, minlength=len(texts))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            owner,
            counts,
        )

    @classmethod
    def bare(cls, texts: pa.Array) -> "Words":
        """Split texts into words in lower case and without their punctuation."""
        words = cls.of(texts)
        marked = pc.invert(pc.utf8_is_alnum(words.vocabulary))
        bare = pc.replace_substring_regex(
            words.vocabulary.filter(marked), r"[^\pL\pM\pN]+", ""
        )
        return words.respelt(
            pc.utf8_lower(pc.replace_with_mask(words.vocabulary, marked, bare))
        )

    def respelt(self, vocabulary: pa.Array) -> "Words":
        """The same words in another spelling; those that became empty are left out."""
        stays = (pc.binary_length(vocabulary).to_numpy() > 0)[self.ids]
        owner = self.owner[stays]
        return Words(vocabulary, self.ids[stays], owner, self.count_by_text(owner))

    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """The positions at which ``width`` words of one text follow each other."""
        last = self.owner[width - 1 :]
        return np.flatnonzero(self.owner[: len(last)] == last)

    def count_by_text(self, owner: np.ndarray) -> np.ndarray:
        """How often ``owner`` names each text."""
        return np.bincount(owner, minlength=len(self.counts))

    def total(self, by_spelling: pa.Array | np.ndarray) -> np.ndarray:
        """Sum over each text's words a whole number that is given per vocabulary entry."""
        values = np.asarray(by_spelling, np.int64)[self.ids]
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.counts)])

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Cut an array with an entry per word into one array per text."""
        return [
            values[start:stop]
            for start, stop in pairwise(lengths_to_offsets(self.counts))
        ]
