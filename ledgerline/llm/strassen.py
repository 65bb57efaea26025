"""Exact products of whole-number matrices by Strassen's recursion.

A product of two matrices split in quadrants takes seven products of quadrants
instead of eight, and some additions; each of the seven is split again.  Sizes
that cannot be halved are padded with zeros.  All sums are int64 and exact.
"""

from __future__ import annotations

import numpy as np

#: Matrices with a side of at most so many rows or columns are multiplied as they are.
LEAF = 32
#: Whole numbers up to here are exact in float64, in which the leaves' products are fast.
EXACT_FLOAT = 1 << 53


def _leaf(a: np.ndarray, b: np.ndarray, bound: int) -> np.ndarray:
    if bound < EXACT_FLOAT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _padded(a: np.ndarray, rows: int, columns: int) -> np.ndarray:
    if a.shape == (rows, columns):
        return a
    out = np.zeros((rows, columns), np.int64)
    out[:a.shape[0], :a.shape[1]] = a
    return out


def _recurse(a: np.ndarray, b: np.ndarray, depth: int, bound: int) -> np.ndarray:
    if not depth:
        return _leaf(a, b, bound)
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    # A sum of two quadrants may double their numbers; half as many are added up in a product.
    deeper = depth - 1, 2 * bound
    p1 = _recurse(a11 + a22, b11 + b22, *deeper)
    p2 = _recurse(a21 + a22, b11, *deeper)
    p3 = _recurse(a11, b12 - b22, *deeper)
    p4 = _recurse(a22, b21 - b11, *deeper)
    p5 = _recurse(a11 + a12, b22, *deeper)
    p6 = _recurse(a21 - a11, b11 + b12, *deeper)
    p7 = _recurse(a12 - a22, b21 + b22, *deeper)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n] = p1 + p4 - p5 + p7
    out[:m, n:] = p3 + p5
    out[m:, :n] = p2 + p4
    out[m:, n:] = p1 - p2 + p3 + p6
    return out


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices; exact if each number of the result fits in int64."""
    (rows, inner), columns = a.shape, b.shape[1]
    if not (rows and inner and columns):
        return np.zeros((rows, columns), np.int64)
    depth = 0
    while min(rows, inner, columns) > LEAF << depth:
        depth += 1
    step = 1 << depth
    m, k, n = (-(-size // step) * step for size in (rows, inner, columns))
    bound = inner * int(max(1, np.abs(a).max())) * int(max(1, np.abs(b).max()))
    return _recurse(_padded(a, m, k), _padded(b, k, n), depth, bound)[:rows, :columns]
