"""Suffix arrays by induced sorting, with NumPy: whole buckets are induced at once."""

from __future__ import annotations

import numpy as np


def smaller_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is larger than the empty one."""
    size = len(text)
    change = np.append(text[1:] != text[:-1], True)
    following = np.minimum.accumulate(np.where(change, np.arange(size), size)[::-1])[::-1]  # the end of each run
    after = np.append(text, -1)[following + 1]
    return text < after


def induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in (at least bucket-wise) order.

    Larger suffixes follow from the suffix after them, bucket by bucket upwards; smaller ones then follow
    downwards. Within a bucket only runs of one symbol wait for each other.
    """
    letters = int(text.max()) + 1
    seeds = np.split(leftmost, np.searchsorted(text[leftmost], np.arange(1, letters)))

    def sweep(order, kind, given, ends):
        pending, done = [[] for _ in range(letters)], [[] for _ in range(letters)]
        if ends is not None:
            pending[text[ends]].append(np.array([ends]))
        # The symbol before each suffix, where the suffix from there on is of this kind.
        preceding = np.append(text.dtype.type(-1), np.where(smaller[:-1] == kind, text[:-1], text.dtype.type(-1)))

        def extend(here):
            symbol = preceding[here]
            fits = symbol >= 0
            here, symbol = here[fits], symbol[fits]
            ordered = np.argsort(symbol, kind="stable")
            before, symbol = here[ordered] - 1, symbol[ordered]
            cuts = [0, *(np.flatnonzero(symbol[1:] != symbol[:-1]) + 1).tolist(), len(symbol)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low < high:
                    pending[symbol[low]].append(before[low:high])

        for letter in order:
            while pending[letter]:  # at first from other buckets, then from runs of this symbol
                here = np.concatenate(pending[letter])
                pending[letter] = []
                done[letter].append(here)
                extend(here)
            extend(given[letter])
        return [np.concatenate(d) if d else np.zeros(0, np.int64) for d in done]

    larger = sweep(range(letters), False, seeds, len(text) - 1)
    reverse = [x[::-1] for x in larger]
    less = sweep(range(letters - 1, -1, -1), True, reverse, None)
    return np.concatenate([part for letter in range(letters) for part in (larger[letter], less[letter][::-1])])


def ranked_pairs(names: np.ndarray) -> np.ndarray:
    """The order of a string's suffixes by doubling, for alphabets with too many buckets to induce."""
    rank, step = names.astype(np.int64), 1
    while True:
        second = np.zeros(len(rank), np.int64)
        second[:-step or None] = rank[step:] + 1 if step < len(rank) else 0
        key = rank * (int(rank.max()) + 2) + second
        order = np.argsort(key)
        new = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        rank = np.empty(len(key), np.int64)
        rank[order] = new
        step *= 2
        if new[-1] == len(key) - 1 or step >= len(key):
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of an integer string in their order."""
    if len(text) < 2:
        return np.arange(len(text))
    text = text.astype(np.int16 if text.max() < 1 << 15 else np.int64)  # short integers are sorted by radix
    smaller = smaller_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return induced(text, smaller, leftmost)
    rough = induced(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    pieces = rough[is_leftmost[rough]]  # substrings up to the next leftmost-smaller suffix, in order
    number = (np.cumsum(is_leftmost) - 1)[pieces]
    end = np.append(leftmost[1:], len(text) - 1)[number]
    length = end - pieces
    differs = length[1:] != length[:-1]
    padded = np.append(text, np.full(int(length.max()) + 1, -1, text.dtype))
    for step in range(int(length.max()) + 1):
        open_ = np.flatnonzero(~differs & (step <= length[1:]))
        if not len(open_):
            break
        differs[open_] = padded[pieces[1:][open_] + step] != padded[pieces[:-1][open_] + step]
    differs |= (end[1:] == len(text) - 1) | (end[:-1] == len(text) - 1)
    names = np.zeros(len(leftmost), np.int64)
    names[number] = np.append(0, np.cumsum(differs))
    return induced(text, smaller, leftmost[ranked_pairs(names)])
