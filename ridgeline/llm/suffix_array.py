"""Suffix arrays by two-stage sorting, in NumPy.

Only suffixes smaller than their successor are sorted directly.  All others
follow from them: a suffix that is not smaller than its successor is placed
by its first byte and by where the successor stands, so scanning the buckets
of first bytes in order puts each into place.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the end."""
    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i:i + len(text)]
    return out


def _sort_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``at`` ordered by the ``depth`` bytes from each position on."""
    order = at[np.argsort(words[at], kind="stable")]
    key = words[order]
    group = np.cumsum(np.concatenate(([False], key[1:] != key[:-1])))
    open_at = np.arange(len(order))
    for skip in range(8, depth, 8):
        sizes = np.bincount(group[open_at])
        open_at = open_at[sizes[group[open_at]] > 1]
        if not len(open_at):
            break
        here = order[open_at] + skip
        key = np.where(here < len(words), words[np.minimum(here, len(words) - 1)], 0)
        own = group[open_at]
        heads = np.concatenate(([True], own[1:] != own[:-1]))
        differs = key != key[np.flatnonzero(heads)[np.cumsum(heads) - 1]]
        if not differs.any():
            continue
        split = np.isin(own, own[differs])
        part, own, key = open_at[split], own[split], key[split]
        starts = np.concatenate(([True], own[1:] != own[:-1]))
        run = np.cumsum(starts) - 1
        best = np.lexsort((key, run))
        order[part] = order[part[best]]
        key = key[best]
        # the first part of a split group keeps its number, the others get new ones
        number = np.cumsum(np.concatenate(([False], key[1:] != key[:-1])) & ~starts)
        inside = number > number[np.flatnonzero(starts)[run]]
        group[part] = np.where(inside, group.max() + number, own)
    return order


def _needed(text: np.ndarray, smaller: np.ndarray, least: int) -> np.ndarray:
    """Marks suffixes with ``least`` bytes before the next separator, and those that place them."""
    clear = np.concatenate((np.flatnonzero(text == 0), [len(text)]))
    begins = np.concatenate(([0], clear[:-1] + 1))
    some = clear - begins >= least
    begins, clear = begins[some], clear[some]
    direct = np.append(np.flatnonzero(smaller), len(text))
    ends = np.minimum(direct[np.searchsorted(direct, clear - least)] + 1, clear)
    steps = np.zeros(len(text) + 1, np.int8)
    steps[begins] += 1
    steps[ends] -= 1
    return np.cumsum(steps[:-1], dtype=np.int8) > 0


def suffix_array(text: np.ndarray, depth: int, least: int = 1) -> np.ndarray:
    """Positions of ``text`` ordered by the ``depth`` bytes that follow them.

    Zero bytes are separators: they are smaller than all others and suffixes
    that begin with one are left out.  So are suffixes with fewer than
    ``least`` bytes before the next separator, but for those from which the
    place of another follows.
    """
    n = len(text)
    words = _words(text)
    after = np.concatenate((text[1:], np.zeros(1, np.uint8)))
    # smaller than the successor: the next different byte is greater
    change = np.append(np.flatnonzero(text != after), n - 1)
    nearest = change[np.searchsorted(change, np.arange(n))]
    smaller = text[nearest] < after[nearest]
    needed = _needed(text, smaller, least)
    at = np.flatnonzero(smaller & needed)
    direct = _sort_directly(at, words, depth) if len(at) else at
    ends = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(placed: np.ndarray) -> np.ndarray:
        """Put the predecessors of ``placed`` that are not smaller into their buckets."""
        before = placed[placed > 0] - 1
        before = before[~smaller[before] & needed[before]]
        first = text[before]
        for byte in np.unique(first):
            induced[byte].append(before[first == byte])
        return before

    separators = np.flatnonzero(text == 0)
    induce(np.concatenate(([n], separators[::-1])) if n and text[-1] else separators)
    out = []
    for byte in range(1, 256):
        done = 0
        while done < len(induced[byte]):  # runs of one byte induce within their own bucket
            induce(induced[byte][done])
            done += 1
        sorted_here = direct[ends[byte]:ends[byte + 1]]
        if len(sorted_here):
            induce(sorted_here)
        out += [*induced[byte], sorted_here]
    return np.concatenate(out) if out else np.empty(0, np.int64)


def repeated_positions(text: np.ndarray, length: int) -> np.ndarray:
    """Marks the positions whose ``length`` bytes also start at another position.

    Equal strings are neighbours in the suffix array, so a position repeats
    when its common prefix with a neighbour is at least ``length`` long.
    """
    order = suffix_array(text, length, length)
    clear = np.concatenate((np.flatnonzero(text == 0), [len(text)]))
    room = clear[np.searchsorted(clear, order)] - order
    order = order[room >= length]
    words = _words(text)
    pairs = np.arange(len(order) - 1) if len(order) else np.empty(0, np.int64)
    for skip in [*range(0, length - 7, 8), length - 8]:
        pairs = pairs[words[order[pairs] + skip] == words[order[pairs + 1] + skip]]
    marks = np.zeros(len(text), bool)
    marks[order[pairs]] = True
    marks[order[pairs + 1]] = True
    return marks
