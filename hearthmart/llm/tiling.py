"""Greedy string tiling with running Karp-Rabin matching (Wise 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hearthmart.llm.words import window_hashes


class Tile(NamedTuple):
    """A token span shared by an item and a document, with zero-based start positions."""

    item_start: int
    doc_start: int
    length: int


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Find non-overlapping matching spans between two token arrays, longest first.

    The search length starts at the longest possible match and halves down to ``min_match``. Ties
    are broken by earliest position in the item, then by earliest position in the document.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    for search_len in _search_lengths(min(len(item), len(doc)), min_match):
        heap = [
            (-m.length, m)
            for m in _find_maximal_matches(
                item, item_unmarked, doc, doc_unmarked, search_len
            )
        ]
        heapq.heapify(heap)
        while heap:
            _, match = heapq.heappop(heap)
            item_span = slice(match.item_start, match.item_start + match.length)
            doc_span = slice(match.doc_start, match.doc_start + match.length)
            unmarked = item_unmarked[item_span] & doc_unmarked[doc_span]
            if unmarked.all():
                item_unmarked[item_span] = doc_unmarked[doc_span] = False
                tiles.append(match)
            else:
                for fragment in _runs(
                    unmarked, match.item_start, match.doc_start, search_len
                ):
                    heapq.heappush(heap, (-fragment.length, fragment))
            if np.count_nonzero(item_unmarked) < min_match:
                return tiles
    return tiles


def _search_lengths(max_length: int, min_length: int) -> Iterator[int]:
    while max_length > min_length:
        yield max_length
        max_length //= 2
    yield min_length


def _find_maximal_matches(
    item: np.ndarray,
    item_unmarked: np.ndarray,
    doc: np.ndarray,
    doc_unmarked: np.ndarray,
    search_len: int,
) -> Iterator[Tile]:
    """Yield all maximal matches of at least ``search_len`` unmarked tokens.

    Window hashes only identify candidate shifts; matches are verified by comparing the tokens.
    """
    item_starts, item_hashes = _hash_unmarked_windows(item, item_unmarked, search_len)
    if not len(item_starts):
        return
    starts_by_hash = defaultdict(list)
    for start, window_hash in zip(
        item_starts.tolist(), item_hashes.tolist(), strict=True
    ):
        starts_by_hash[window_hash].append(start)
    doc_starts, doc_hashes = _hash_unmarked_windows(doc, doc_unmarked, search_len)
    is_hit = np.isin(doc_hashes, item_hashes)
    hits = zip(doc_starts[is_hit].tolist(), doc_hashes[is_hit].tolist(), strict=True)
    for shift in {
        doc_start - start
        for doc_start, window_hash in hits
        for start in starts_by_hash[window_hash]
    }:
        first = max(0, -shift)
        stop = min(len(item), len(doc) - shift)
        item_span = slice(first, stop)
        doc_span = slice(first + shift, stop + shift)
        is_match = (
            (item[item_span] == doc[doc_span])
            & item_unmarked[item_span]
            & doc_unmarked[doc_span]
        )
        yield from _runs(is_match, first, first + shift, search_len)


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    marked_cumsum = np.concatenate([[0], np.cumsum(~unmarked)])
    starts = np.flatnonzero(marked_cumsum[window_size:] == marked_cumsum[:-window_size])
    return starts, window_hashes(tokens, window_size)[starts]


def _runs(
    mask: np.ndarray, item_start: int, doc_start: int, min_length: int
) -> Iterator[Tile]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    for start, stop in zip(edges[::2], edges[1::2], strict=True):
        if stop - start >= min_length:
            yield Tile(item_start + start, doc_start + start, stop - start)
