"""Brute-force reference implementations of the corpus operators, for small inputs."""

from collections import Counter
from itertools import groupby

import xxhash


def find_true_runs(flags: list[bool]) -> list[tuple[int, int]]:
    runs, offset = [], 0
    for flag, group in groupby(flags):
        run_length = len(list(group))
        if flag:
            runs.append((offset, offset + run_length))
        offset += run_length
    return runs


def _sliding_windows(symbols, width: int):
    return [symbols[start : start + width] for start in range(len(symbols) - width + 1)]


def _flag_repeated_symbols(symbols, width: int, is_duplicate) -> list[bool]:
    flags = [False] * len(symbols)
    for start, window in enumerate(_sliding_windows(symbols, width)):
        if is_duplicate(window):
            flags[start : start + width] = [True] * width
    return flags


def expected_byte_dedup(rows, width: int) -> list[tuple]:
    """Return (id, removed spans, retained bytes) for each (id, text) row."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window
        for encoded in encoded_texts
        for window in _sliding_windows(encoded, width)
    )
    result = []
    for (doc_id, _), encoded in zip(rows, encoded_texts, strict=True):
        flags = _flag_repeated_symbols(
            encoded, width, lambda window: counts[window] > 1
        )
        result.append(
            (
                doc_id,
                find_true_runs(flags),
                bytes(b for b, is_removed in zip(encoded, flags) if not is_removed),
            )
        )
    return result


def repeated_passages(rows, width: int) -> list[tuple]:
    """Return (id, word count, removed spans, retained words) for each (id, text) row."""
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for window in _sliding_windows(words, width):
            min_id_by_window.setdefault(window, doc_id)
    result = []
    for doc_id, words in tokenized_docs:
        flags = _flag_repeated_symbols(
            words,
            width,
            lambda w, current_id=doc_id: current_id is not None
            and min_id_by_window[w] < current_id,
        )
        retained_words = [
            word for word, is_removed in zip(words, flags) if not is_removed
        ]
        result.append((doc_id, len(words), find_true_runs(flags), retained_words))
    return result


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = _sliding_windows(words, 3) or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def expected_simhash_groups(rows, max_distance: int) -> list[tuple]:
    """Return (id, unsigned fingerprint, lowest id in its connected component) per (id, text) row."""
    fingerprints = [simhash(text) for _, text in rows]
    result = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        visited, frontier = set(), {fingerprint}
        while frontier:
            visited |= frontier
            neighbours = {
                p
                for p in fingerprints
                for q in frontier
                if (p ^ q).bit_count() <= max_distance
            }
            frontier = neighbours - visited
        member_ids = [
            i
            for (i, _), p in zip(rows, fingerprints, strict=True)
            if p in visited and i is not None
        ]
        result.append((doc_id, fingerprint, min(member_ids, default=None)))
    return result
