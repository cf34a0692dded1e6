"""The two feature views of a document used to train the quality classifiers.

The *content* view uses the words and characters of the text. The *metadata* view uses only the
page's catalogue fields, such as source and language, and its size and layout.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthmart.llm.words import (
    Words,
    lengths_to_offsets,
    hash_strings,
    text_bytes,
    window_hashes,
)

WORD_BUCKETS = 128
FIELD_BUCKETS = 64

# Each character class yields one feature: its number of occurrences per word.
_CHARACTER_CLASSES = (b".?;:", b",", b"!", b"0123456789", b"#$%&*+/<=>@[\\]^_`{|}~")
_LENGTH_PRIOR = 8
_HASHED_PENALTY = 300.0


def content_view(texts: pa.Array) -> np.ndarray:
    """Build the content feature matrix: summary statistics followed by a hashed bag of words.

    The statistics cover word shapes, character classes, repeated n-grams and mean word length.
    """
    words = Words.of(texts)
    num_rows = len(texts)
    smoothed_counts = words.counts + _LENGTH_PRIOR
    shape_checks = pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_alpha
    token_hashes = hash_strings(pc.ascii_lower(words.vocabulary))[words.ids]
    summary_features = [
        *(
            words.total(has_shape(words.vocabulary)) / smoothed_counts
            for has_shape in shape_checks
        ),
        np.log1p(_count_character_classes(texts) / smoothed_counts[:, None]),
        *(
            _count_repeated_ngrams(words, token_hashes, n) / smoothed_counts
            for n in (1, 3)
        ),
        np.log1p(
            words.total(pc.utf8_length(words.vocabulary)) / np.maximum(words.counts, 1)
        ),
    ]
    term_freqs = (
        _count_buckets(token_hashes, words.owner, num_rows, WORD_BUCKETS)
        / smoothed_counts[:, None]
    )
    return np.column_stack([*summary_features, np.sqrt(term_freqs)]).astype(np.float16)


def metadata_view(texts: pa.Array, fields: pa.Array) -> np.ndarray:
    """Build the metadata feature matrix: byte size, line statistics, then hashed ``fields``."""
    lines = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    log_lengths = np.log1p(pc.binary_length(lines.flatten()).to_numpy())
    log_size = np.log1p(pc.binary_length(texts).to_numpy())
    starts = lengths_to_offsets(line_counts)[:-1]
    max_log_length = np.maximum.reduceat(log_lengths, starts)
    layout_features = [
        log_size,
        np.log(line_counts),
        max_log_length,
        np.exp(max_log_length - log_size),
        np.add.reduceat(log_lengths, starts) / line_counts,
    ]
    field_hashes = fields.flatten().to_numpy()
    row_ids = pc.list_parent_indices(fields).to_numpy()
    field_counts = _count_buckets(field_hashes, row_ids, len(texts), FIELD_BUCKETS)
    return np.column_stack([*layout_features, field_counts]).astype(np.float16)


def ridge_penalties(num_features: int, num_hashed: int) -> np.ndarray:
    """Return per-feature ridge penalties, higher for the last ``num_hashed``, which are noisy."""
    return np.repeat([1.0, _HASHED_PENALTY], [num_features - num_hashed, num_hashed])


def _count_buckets(
    hashes: np.ndarray, row_ids: np.ndarray, num_rows: int, num_buckets: int
) -> np.ndarray:
    flat_indices = row_ids * num_buckets + (hashes % num_buckets).astype(np.int64)
    return np.bincount(flat_indices, minlength=num_rows * num_buckets).reshape(
        num_rows, num_buckets
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, -1, np.int8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(chars)] = class_id
    data, offsets = text_bytes(texts)
    positions = np.flatnonzero(byte_to_class.take(data) >= 0)
    text_ids = np.searchsorted(offsets, positions, side="right") - 1
    return _count_buckets(
        byte_to_class[data[positions]], text_ids, len(texts), len(_CHARACTER_CLASSES)
    )


def _count_repeated_ngrams(
    words: Words, token_hashes: np.ndarray, n: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    starts = words.window_starts(n)
    ngram_hashes = (window_hashes(token_hashes, n)[starts] >> np.uint64(16)).view(
        np.int64
    )
    keys = np.sort(words.owner[starts] << 48 | ngram_hashes)
    return words.count_by_text(keys[1:][keys[1:] == keys[:-1]] >> 48)
