"""Bases of crystal lattices, compared whatever cell describes them."""

from __future__ import annotations

from itertools import product

import numpy as np

#: A primitive basis for each centring, in units of the cell vectors.
PRIMITIVE = {
    "P": [[1, 0, 0], [0, 1, 0], [0, 0, 1]],
    "A": [[1, 0, 0], [0, 1 / 2, 1 / 2], [0, 0, 1]],
    "B": [[1 / 2, 0, 1 / 2], [0, 1, 0], [0, 0, 1]],
    "C": [[1 / 2, 1 / 2, 0], [0, 1, 0], [0, 0, 1]],
    "I": [[1, 0, 0], [0, 1, 0], [1 / 2, 1 / 2, 1 / 2]],
    "F": [[1 / 2, 1 / 2, 0], [1 / 2, 0, 1 / 2], [0, 1 / 2, 1 / 2]],
    "RH": [[2 / 3, 1 / 3, 1 / 3], [-1 / 3, 1 / 3, 1 / 3], [-1 / 3, -2 / 3, 1 / 3]],
}
#: Vectors this much longer than the shortest possible can stand in a basis
#: that agrees with the shortest one of a slightly different lattice.
SLACK = 1.08
_STEPS = np.array([s for s in product(range(-2, 3), repeat=3) if any(s)])
#: Whether three steps span the whole lattice.
_SPANS = np.abs(np.cross(_STEPS[:, None], _STEPS[None]) @ _STEPS.T) == 1
_SUMS = np.array([[a, b, 1] for a in (-1, 0, 1) for b in (-1, 0, 1)])


def gram(cells: np.ndarray, centrings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Products of the vectors of each cell's primitive basis, and the rows of the cells they
    belong to; cells that cannot exist have none."""
    with np.errstate(invalid="ignore"):
        cosines = np.cos(np.radians(cells[:, 3:]))
        possible = np.isfinite(cells).all(axis=1) & (cells[:, :3] > 0).all(axis=1) & ((cells[:, 3:] > 0) & (cells[:, 3:] < 180)).all(axis=1)
    angles = np.tile(np.eye(3), (len(cells), 1, 1))
    for column, (i, j) in enumerate(((1, 2), (0, 2), (0, 1))):
        angles[:, i, j] = angles[:, j, i] = np.where(possible, cosines[:, column], 1.0)
    rows = np.flatnonzero(possible & (np.linalg.det(angles) > 1e-9))
    lengths = cells[rows, :3]
    basis = np.array([PRIMITIVE[centrings[row]] for row in rows], float).reshape(-1, 3, 3)
    return basis @ (angles[rows] * lengths[:, :, None] * lengths[:, None]) @ basis.transpose(0, 2, 1), rows


def reduced(products: np.ndarray) -> np.ndarray:
    """The products of bases that no sum of their vectors can shorten, shortest vector first."""
    products, left = products.copy(), np.arange(len(products))
    while len(left):
        now = products[left]
        order = np.argsort(np.diagonal(now, axis1=1, axis2=2), axis=1, kind="stable")
        now = np.take_along_axis(np.take_along_axis(now, order[:, :, None], 1), order[:, None], 2)
        change, open_ = np.tile(np.eye(3), (len(left), 1, 1)), np.ones(len(left), bool)
        for i, j in ((1, 0), (2, 0), (2, 1)):
            times = np.round(now[:, i, j] / now[:, j, j])
            gain = times * (2 * now[:, i, j] - times * now[:, j, j])
            times = np.where(open_ & (gain > 1e-9 * now[:, i, i]), times, 0)
            change[:, i, j] -= times
            open_ &= times == 0
        sizes = np.einsum("si,nij,sj->ns", _SUMS, now, _SUMS)
        change[open_, 2] = _SUMS[np.argmin(sizes[open_], axis=1)]
        done = open_ & (sizes.min(axis=1) >= now[:, 2, 2] * (1 - 1e-9))
        products[left] = np.where(done[:, None, None], now, change @ now @ change.transpose(0, 2, 1))
        left = left[~done]
    return products


def _with_each(rows: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each of ``rows`` with every column that ``fits`` marks in it: positions in ``rows``, and columns."""
    counts, columns = fits.sum(axis=1), np.nonzero(fits)[1]
    times = counts[rows]
    at = np.repeat(np.arange(len(rows)), times)
    before = np.repeat((np.cumsum(counts) - counts)[rows] - (np.cumsum(times) - times), times)
    return at, columns[before + np.arange(len(at))]


def shapes(products: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths and angles of each lattice's shortest bases, and of those that nearly are.

    Returns the lattice's row of each basis, its lengths and angles, and whether
    it is a shortest one, with the smallest sum of lengths.  Those stand in one
    order and direction of their vectors, the others in every one, so one
    comparison decides whether a basis of one lattice agrees with some basis of
    another.
    """
    products = reduced(products)
    least = np.sqrt(np.diagonal(products, axis1=1, axis2=2))
    moved = _STEPS @ products
    sizes = np.sqrt((moved * _STEPS).sum(axis=2))
    slots = [(sizes <= SLACK * size) & (sizes >= size / SLACK) for size in least.T[:, :, None]]
    slots[0][:, :len(_STEPS) // 2] = False  # turning all three vectors round changes nothing
    row, i = np.nonzero(slots[0])
    at, j = _with_each(row, slots[1])
    row, i = row[at], i[at]
    at, k = _with_each(row, slots[2])
    spans = _SPANS[i[at], j[at], k]
    at, k = at[spans], k[spans]
    row, i, j = row[at], i[at], j[at]
    x, y, z = (sizes[row, v] for v in (i, j, k))
    cosines = [(moved[row, v] * _STEPS[w]).sum(axis=1) / both for v, w, both in ((j, k, y * z), (i, k, x * z), (i, j, x * y))]
    every = np.round(np.column_stack([x, y, z, *(np.degrees(np.arccos(np.clip(c, -1, 1))) for c in cosines)]), 7)
    order = np.lexsort([*every.T, row])
    row, every = row[order], every[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (every[1:] != every[:-1]).any(axis=1)
    row, every = row[new], every[new]
    total, smallest = every[:, :3].sum(axis=1), np.full(len(products), np.inf)
    np.minimum.at(smallest, row, total)
    # Turning vectors round can make two of the angles at most 90 degrees.
    first = (total <= smallest[row] + 1e-5) & (np.diff(every[:, :3], axis=1) >= -1e-5).all(axis=1) & (every[:, 3:5] <= 90 + 1e-5).all(axis=1)
    return row, every, first
