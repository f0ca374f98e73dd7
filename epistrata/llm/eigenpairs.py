"""Leading eigenpairs of a symmetric matrix that is known only by its products (Jacobi-Davidson)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Multiply = Callable[[np.ndarray], np.ndarray]

EPS = np.finfo(float).eps
# Products spent on one set of correction equations, and the fall of their residuals that is enough.
INNER_STEPS, INNER_FALL = 4, 0.1
# The search space is cut to its best 2 times the wanted pairs when it has more than 5 times as many.
KEEP, LIMIT = 2, 5


def minres(multiply: Multiply, right: np.ndarray, steps: int, fall: float) -> np.ndarray:
    """Approximate solutions of ``multiply(x) = right`` with least residuals, one for each column.

    The operator is symmetric in every column, not necessarily definite. All columns go through
    the same steps, so each step costs one product.
    """
    def share(of: np.ndarray, along: np.ndarray) -> np.ndarray:
        size = (along * along).sum(0)
        return (of * along).sum(0) / np.where(size > 0, size, 1)

    x, left = np.zeros_like(right), right
    ways = [(right, multiply(right))]
    for step in range(steps):
        way, image = ways[-1]
        part = share(left, image)
        x, left = x + part * way, left - part * image
        if step + 1 == steps or (np.linalg.norm(left, axis=0) <= fall * np.linalg.norm(right, axis=0)).all():
            break
        new, new_image = image, multiply(image)
        for way, image in reversed(ways[-2:]):
            part = share(new_image, image)
            new, new_image = new - part * way, new_image - part * image
        ways.append((new, new_image))
    return x


def _orthonormal(new: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``known``; maybe without columns."""
    length = np.linalg.norm(new, axis=0)
    new = new[:, length > 0] / length[length > 0]
    for _ in range(2):
        new = new - known @ (known.T @ new)
    new, size, _ = np.linalg.svd(new, full_matrices=False)
    new = new[:, size > 1e-8]
    return np.linalg.qr(new - known @ (known.T @ new))[0]


def leading_eigenpairs(multiply: Multiply, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``multiply(block)`` returns the product of the ``size`` by ``size`` matrix with a block of columns. Pairs are
    locked, largest first, when their residual is down to double precision: the machine's, or the rounding
    that the products themselves show by not being quite symmetric. With fewer than ``wanted`` rows all pairs are returned.
    """
    wanted = min(wanted, size)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, wanted)))[0]
    images = multiply(basis)
    locked, found, top = np.empty((size, 0)), np.empty(0), 0.0
    while True:
        inner = basis.T @ images
        rounding = np.abs(inner - inner.T).max()
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        values, basis, images = values[::-1], basis @ mix[:, ::-1], images @ mix[:, ::-1]
        top = max(top, values[0])
        left = wanted - len(found)
        residuals = images[:, :left] - basis[:, :left] * values[:left]
        exact = np.linalg.norm(residuals, axis=0) <= size * EPS * top + 10 * rounding
        done = left if exact.all() else int(np.argmin(exact))
        locked, found = np.hstack([locked, basis[:, :done]]), np.append(found, values[:done])
        values, basis, images, residuals = values[done:], basis[:, done:], images[:, done:], residuals[:, done:]
        left -= done
        if left and basis.shape[1] > LIMIT * wanted:
            basis, images = basis[:, : KEEP * wanted], images[:, : KEEP * wanted]
        if left:
            near = np.hstack([locked, basis[:, :left]])

            def away(block: np.ndarray, near: np.ndarray = near) -> np.ndarray:
                return block - near @ (near.T @ block)

            def shifted(block: np.ndarray, away: Multiply = away, values: np.ndarray = values[:left]) -> np.ndarray:
                return away(multiply(block) - block * values)

            corrections = minres(shifted, -away(residuals), INNER_STEPS, INNER_FALL)
            new = _orthonormal(corrections, np.hstack([locked, basis]))
            if new.shape[1]:
                basis, images = np.hstack([basis, new]), np.hstack([images, multiply(new)])
                continue
            # Nothing is left to add: the search space holds the remaining pairs exactly.
            locked, found = np.hstack([locked, basis[:, :left]]), np.append(found, values[:left])
        order = np.argsort(-found, kind="stable")
        return found[order], locked[:, order]
