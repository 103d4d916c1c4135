"""Dense algebra over distributed sufficient statistics.

Linear models with a handful of features never need the rows on the driver: one aggregate gives
the count, the sums and the cross-product (Gram) matrix of features and target, and every least
squares, ridge, lasso, elastic-net, Bayesian ridge, VIF and PCA computation below is a small
p x p problem solved from those statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import quote


WIDE_COLUMNS = 24


@dataclass
class Moments:
    """Count, sums and Gram matrix of columns [x_1..x_p, (y)] over complete rows."""

    names: list[str]
    n: float
    sums: np.ndarray
    gram: np.ndarray

    def mean(self) -> np.ndarray:
        return self.sums / self.n

    def centred(self) -> np.ndarray:
        """Sum of products of deviations from the mean."""
        m = self.mean()
        return self.gram - self.n * np.outer(m, m)

    def spread(self) -> np.ndarray:
        """Standard deviation of each column; exactly 0 where only rounding keeps a constant from it."""
        variance = np.clip(np.diag(self.centred()), 0, None) / self.n
        return np.sqrt(np.where(variance > 1e-12 * np.diag(self.gram) / self.n, variance, 0.0))

    def index(self, cols: list[str] | str):
        if isinstance(cols, str):
            return self.names.index(cols)
        return [self.names.index(c) for c in cols]


def moments(df: DataFrame, cols: list[str | Column], names: list[str] | None = None,
            where: Column | None = None) -> Moments:
    """One aggregate: n, sum of each column and sum of each pairwise product.

    Only rows where every column is non-NULL (and ``where`` holds) count.
    """
    exprs = [F.col(quote(c)).cast("double") if isinstance(c, str) else c.cast("double")
             for c in cols]
    names = names or [c if isinstance(c, str) else f"c{i}" for i, c in enumerate(cols)]
    p = len(exprs)
    complete = F.lit(True)
    for e in exprs:
        complete = complete & e.isNotNull()
    if where is not None:
        complete = complete & where
    if p > WIDE_COLUMNS:
        return _wide_moments(df.where(complete).select(
            *[e.alias(f"v{i}") for i, e in enumerate(exprs)]), names, p)
    sel = df.select(*[F.when(complete, e).alias(f"v{i}") for i, e in enumerate(exprs)],
                    complete.alias("ok"))
    aggs = [F.count_if(F.col("ok")).alias("n")]
    aggs += [F.sum(f"v{i}").alias(f"s{i}") for i in range(p)]
    aggs += [F.sum(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"g{i}_{j}")
             for i in range(p) for j in range(i, p)]
    row = sel.agg(*aggs).first()
    sums = np.array([row[f"s{i}"] or 0.0 for i in range(p)], dtype=float)
    gram = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            gram[i, j] = gram[j, i] = row[f"g{i}_{j}"] or 0.0
    return Moments(names, float(row["n"]), sums, gram)


def _wide_moments(sel: DataFrame, names: list[str], p: int) -> Moments:
    """Moments of many columns: each partition folds its Arrow batches into a partial count,
    sums and Gram matrix with NumPy, emitted as (index, value) rows and summed by index, so the
    plan stays small however wide the input is."""
    import pandas as pd

    def partial(batches):
        n, sums, gram = 0.0, np.zeros(p), np.zeros((p, p))
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64)
            n += len(x)
            sums += x.sum(axis=0)
            gram += x.T @ x
        keys = np.arange(-1, p + p * p, dtype=np.int64)
        yield pd.DataFrame({"k": keys, "v": np.concatenate([[n], sums, gram.ravel()])})
    tot = sel.mapInPandas(partial, "k long, v double").groupBy("k").agg(F.sum("v").alias("v"))
    got = {r["k"]: r["v"] for r in tot.collect()}
    n = got.get(-1, 0.0)
    sums = np.array([got.get(i, 0.0) for i in range(p)])
    gram = np.array([got.get(p + i, 0.0) for i in range(p * p)]).reshape(p, p)
    return Moments(names, float(n), sums, gram)


def ridge(m: Moments, features: list[str], target: str, l2: float,
          intercept: bool = True) -> tuple[float, np.ndarray]:
    """Minimise sum of squared residuals + l2 * |w|^2, intercept unpenalised."""
    fi, ti = m.index(features), m.index(target)
    if intercept:
        c = m.centred()
        a = c[np.ix_(fi, fi)] + l2 * np.eye(len(fi))
        w = np.linalg.solve(a, c[fi, ti]) if fi else np.zeros(0)
        b = m.mean()[ti] - m.mean()[fi] @ w
        return float(b), w
    a = m.gram[np.ix_(fi, fi)] + l2 * np.eye(len(fi))
    return 0.0, np.linalg.lstsq(a, m.gram[fi, ti], rcond=None)[0]


def elastic_net(m: Moments, features: list[str], target: str, alpha: float, l1_ratio: float,
                tol: float = 1e-12, max_iter: int = 100_000) -> tuple[float, np.ndarray]:
    """Minimise (1/2n) RSS + alpha * (l1_ratio |w|_1 + (1 - l1_ratio)/2 |w|^2), intercept free.

    Cyclic coordinate descent on the centred Gram matrix; exact for any row count.
    """
    fi, ti = m.index(features), m.index(target)
    c = m.centred()
    g, r = c[np.ix_(fi, fi)], c[fi, ti]
    n = m.n
    w = np.zeros(len(fi))
    l1, l2 = n * alpha * l1_ratio, n * alpha * (1 - l1_ratio)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(len(fi)):
            rho = r[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (g[j, j] + l2) if g[j, j] + l2 > 0 \
                else 0.0
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta <= tol * max(1.0, np.abs(w).max(initial=0.0)):
            break
    b = m.mean()[ti] - m.mean()[fi] @ w
    return float(b), w


def bayesian_ridge(m: Moments, features: list[str], target: str, max_iter: int = 300,
                   tol: float = 1e-3, a1: float = 1e-6, a2: float = 1e-6, l1: float = 1e-6,
                   l2: float = 1e-6) -> tuple[float, np.ndarray]:
    """Evidence-maximising Bayesian ridge (Gaussian prior on weights, Gamma hyper-priors).

    The noise precision alpha and weight precision lambda are re-estimated from the eigenvalues
    of the centred Gram matrix until the weights settle (MacKay's updates).
    """
    fi, ti = m.index(features), m.index(target)
    c = m.centred()
    xtx, xty, yty = c[np.ix_(fi, fi)], c[fi, ti], c[ti, ti]
    n = m.n
    eig, vec = np.linalg.eigh(xtx)
    eig = np.clip(eig, 0, None)
    var_y = yty / n if n else 0.0
    alpha = 1.0 / (var_y + np.finfo(float).eps)
    lam = 1.0
    w_old = None
    for _ in range(max_iter):
        w = vec @ ((vec.T @ xty) / (eig + lam / alpha))
        rss = max(yty - 2 * w @ xty + w @ xtx @ w, 0.0)
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2 * l1) / (w @ w + 2 * l2)
        alpha = (n - gamma + 2 * a1) / (rss + 2 * a2)
        if w_old is not None and np.sum(np.abs(w_old - w)) < tol:
            break
        w_old = w
    w = vec @ ((vec.T @ xty) / (eig + lam / alpha))
    b = m.mean()[ti] - m.mean()[fi] @ w
    return float(b), w


def pearson(m: Moments, a: str, b: str) -> float | None:
    c = m.centred()
    i, j = m.index(a), m.index(b)
    if m.n < 2 or c[i, i] <= 0 or c[j, j] <= 0:
        return None
    return float(c[i, j] / np.sqrt(c[i, i] * c[j, j]))


def linear_predict(features: list[str], coef, intercept: float) -> Column:
    out = F.lit(float(intercept))
    for c, w in zip(features, coef):
        out = out + F.lit(float(w)) * F.col(quote(c)).cast("double")
    return out


def principal_axes(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors as columns, each signed so that its
    largest-magnitude weight is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        k = np.argmax(np.abs(vecs[:, j]))
        if vecs[k, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return np.clip(vals, 0, None), vecs


def components_for(vals: np.ndarray, share: float) -> int:
    total = vals.sum()
    if total <= 0:
        return 0
    cum = np.cumsum(vals) / total
    return int(np.searchsorted(cum, share - 1e-12) + 1)
