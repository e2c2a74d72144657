"""Suffix sorting of bytes, and the strings that it shows to repeat.

Suffixes that share a prefix are neighbours in the order, so comparing neighbours is enough
to tell which places of a text go on alike.
"""

from __future__ import annotations

import numpy as np

WORD = 8


def words_at(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Eight bytes from each place on as a number that sorts like them.

    ``text`` must go on for ``WORD`` bytes after the last place.
    """
    view = np.ndarray(len(text) - WORD + 1, ">u8", text, strides=(1,))
    return view[places].astype(np.uint64)


def suffix_array(text: np.ndarray, depth: int, places: np.ndarray | None = None) -> np.ndarray:
    """``places`` of ``text``, all by default, in the order of their suffixes' first ``depth`` bytes at least."""
    padded = np.concatenate([text, np.zeros(depth + 2 * WORD, dtype=np.uint8)])
    # Backwards, as of suffixes that agree up to the text's end the shorter one comes first.
    places = np.sort(np.arange(len(text)) if places is None else places)[::-1]
    keys = words_at(padded, places)
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    new = np.append(True, keys[1:] != keys[:-1])
    for offset in range(WORD, depth, WORD):
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        group = np.cumsum(new)[tied]
        keys = words_at(padded, places[tied] + offset)
        order = np.lexsort((keys, group))
        places[tied], keys = places[tied][order], keys[order]
        new[tied[1:]] |= keys[1:] != keys[:-1]
    return places


def share_prefix(text: np.ndarray, ordered: np.ndarray, length: int) -> np.ndarray:
    """Whether each place's next ``length`` bytes equal those of the place before it in ``ordered``."""
    padded = np.concatenate([text, np.zeros(length + 2 * WORD, dtype=np.uint8)])
    same = np.arange(1, len(ordered))
    for offset in range(0, length, WORD):
        beyond = np.uint64(8 * max(0, offset + WORD - length))
        here = words_at(padded, ordered[same] + offset) >> beyond
        same = same[here == words_at(padded, ordered[same - 1] + offset) >> beyond]
    shared = np.zeros(len(ordered), dtype=bool)
    shared[same] = True
    return shared
