"""Leading eigenvalues of a symmetric matrix by slicing its spectrum.

The pivots of an LDL' factorisation have the signs of the eigenvalues, so factorising a shifted
matrix counts the eigenvalues above the shift.  Counts isolate each eigenvalue, Rayleigh quotient
iteration finds it within a few steps, and counts on both sides prove its number.  The matrix is made
tridiagonal once, so that a factorisation takes as many steps as it has rows.
"""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    left, off = matrix.astype(float), []
    diagonal = [left[0, 0]] if len(left) else []
    while len(left) > 1:
        column, left = left[1:, 0].copy(), left[1:, 1:].copy()
        length = np.linalg.norm(column)
        off.append(length)
        column[0] += np.copysign(length, column[0])
        if (size := np.linalg.norm(column)) > 0:
            axis = column / size
            side = left @ axis
            side -= (axis @ side) * axis
            left -= 2 * (np.outer(axis, side) + np.outer(side, axis))
        diagonal.append(left[0, 0])
    return np.array(diagonal), np.array(off)


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """Eigenvalues above the shift: positive pivots of the shifted tridiagonal matrix."""
    found, pivot = 0, np.inf
    for own, square in zip((diagonal - shift).tolist(), [0.0, *(off**2).tolist()]):
        pivot = own - square / (pivot or -1e-300)
        found += pivot > 0
    return found


def iterate(matrix: np.ndarray, shift: float, known: np.ndarray, tiny: float, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Eigenvalue near the shift and its unit vector, at right angles to the known ones."""

    def solved(at: float, vector: np.ndarray) -> np.ndarray:
        step = np.linalg.solve(matrix - (at + tiny) * np.eye(len(matrix)), vector)
        step -= known @ (known.T @ step)
        step -= known @ (known.T @ step)
        return step / np.linalg.norm(step)

    vector = solved(shift, solved(shift, start))
    value = vector @ matrix @ vector
    for _ in range(30):
        vector = solved(value, vector)
        last, value = value, vector @ matrix @ vector
        if abs(value - last) <= tiny:
            break
    return float(value), vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues that agree to about 12 digits can't be told apart; theirs are any vectors at right angles.
    """
    dims = len(matrix)
    form = tridiagonal(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0)) or 1.0
    slack, rng = 1e-12 * bound, np.random.default_rng(0)
    values, vectors = np.empty(0), np.empty((dims, 0))
    for number in range(1, min(count, dims) + 1):
        low, high = -bound - slack, (values[-1] if len(values) else bound) + slack
        n_low, n_high = dims, count_above(*form, high)
        while True:
            # The eigenvalue lies between low and high; alone there, or with others no farther than slack.
            narrow = high - low <= slack
            if narrow or (n_low, n_high) == (number, number - 1):
                value, vector = iterate(matrix, (low + high) / 2, vectors, 1e-3 * slack, rng.normal(size=dims))
                if low - slack <= value <= high + slack and count_above(*form, value + 2 * slack) < number <= count_above(*form, value - 2 * slack):
                    break
                if narrow:
                    raise ArithmeticError(f"eigenvalue {number} can't be confirmed")
            middle = (low + high) / 2
            if (n := count_above(*form, middle)) >= number:
                low, n_low = middle, n
            else:
                high, n_high = middle, n
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors
