"""Dot products of sparse vectors within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Products that are held at once.
STEP = 2_000_000


def close_vectors(left: list[np.ndarray], right: list[np.ndarray], least: float,
                  step: int = STEP) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(a, b, dot)``: vectors of both sides whose dot product is ``least`` or more.

    A side is three arrays with an entry for each weight: vector number, term number, weight.
    As many left vectors are taken at a time as make about ``step`` products.
    """
    if not len(left[0]) or not len(right[0]):
        return
    by_vector = np.argsort(left[0], kind="stable")
    vector, term, weight = (x[by_vector] for x in left)
    by_term = np.argsort(right[1], kind="stable")
    right_vector, right_term, right_weight = (x[by_term] for x in right)
    names, column = np.unique(right_vector, return_inverse=True)
    begin = np.searchsorted(right_term, term)
    meets = np.searchsorted(right_term, term, "right") - begin
    first = np.flatnonzero(np.diff(vector, prepend=vector[0] - 1))
    block = np.cumsum(np.add.reduceat(meets, first) + len(names)) // step
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(first)]
    row = np.repeat(np.arange(len(first)), np.diff(first, append=len(vector)))
    for v0, v1 in zip(cuts, cuts[1:]):
        e0, e1 = first[v0], first[v1] if v1 < len(first) else len(vector)
        n = meets[e0:e1]
        entry = np.repeat(np.arange(e0, e1), n)
        at = np.arange(len(entry)) + np.repeat(begin[e0:e1] - (np.cumsum(n) - n), n)
        dots = np.bincount((row[entry] - v0) * len(names) + column[at],
                           weight[entry] * right_weight[at])
        close = np.flatnonzero(dots >= least)
        yield vector[first[v0 + close // len(names)]], names[close % len(names)], dots[close]
