"""Brute-force reference implementations used to verify the Spark jobs."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import dropwhile, groupby

import numpy as np

from tests import made_up


def words(text: str | None) -> list[str]:
    tokens = []
    for chunk in (text or "").lower().split():
        before_url, _, url_tail = chunk.partition("http")
        first, *tagged = (
            (before_url if url_tail else chunk).replace("@", "#").split("#")
        )
        suffixes = [
            "".join(dropwhile(lambda c: c.isalnum() or c == "_", part))
            for part in tagged
        ]
        runs = groupby(" ".join([first, *suffixes]), key=lambda c: "a" <= c <= "z")
        tokens += ["".join(run) for is_letter, run in runs if is_letter]
    return tokens


def terms(text: str | None, max_ngram: int) -> Counter:
    tokens = [word for word in words(text) if len(word) > 1]
    sizes = range(1, max_ngram + 1)
    return Counter(
        " ".join(tokens[i : i + n]) for n in sizes for i in range(len(tokens) - n + 1)
    )


def weights(
    text: str | None, idf: Mapping[str, float], max_ngram: int = 2
) -> dict[str, float]:
    tfidf = {
        term: tf * idf[term]
        for term, tf in terms(text, max_ngram).items()
        if term in idf
    }
    return {term: value / math.hypot(*tfidf.values()) for term, value in tfidf.items()}


def score(
    text: str | None, max_ngram: int = 2, intercept: float = -0.125
) -> tuple[str, float]:
    features = weights(
        text, {term: idf for term, (idf, _) in made_up.TERMS.items()}, max_ngram
    )
    z = intercept + sum(
        value * made_up.TERMS[term][1] for term, value in features.items()
    )
    return "positive" if z > 0 else "negative", 1 / (1 + math.exp(-abs(z)))


def held_out(keys: Iterable[int], seed: int = 42) -> set[int]:
    ordered = sorted(
        keys, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )
    return set(ordered[: -(-len(ordered) // 5)])


def fit_idf(
    texts: Sequence[str], max_terms: int, max_ngram: int = 2
) -> dict[str, float]:
    term_freq, doc_freq = Counter(), Counter()
    for text in texts:
        term_freq.update(terms(text, max_ngram))
        doc_freq.update(set(terms(text, max_ngram)))
    top_terms = sorted(term_freq, key=lambda term: (-term_freq[term], term))[:max_terms]
    return {
        term: math.log((1 + len(texts)) / (1 + doc_freq[term])) + 1
        for term in top_terms
    }


def tfidf_matrix(texts: Sequence[str], idf: Mapping[str, float]) -> np.ndarray:
    rows = [weights(text, idf) for text in texts]
    return np.array([[row.get(term, 0.0) for term in idf] for row in rows])


def logistic_loss(
    x: np.ndarray, y: np.ndarray, intercept: float, w: np.ndarray
) -> float:
    return np.logaddexp(0, -(2 * y - 1) * (x @ w + intercept)).sum() + w @ w / 2


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit L2-regularized logistic regression using Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ w
        )
    return w[0], w[1:]


def hinge_loss_lower_bound(x: np.ndarray, signs: np.ndarray) -> float:
    """Return a lower bound on the regularized hinge loss by maximizing the SVM dual with SMO."""
    kernel, dual_coef = x @ x.T, np.zeros(len(x))
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    for _ in range(5000):
        gradient = signs - kernel @ dual_coef
        i = np.where(dual_coef < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(dual_coef > lower + 1e-12, gradient, np.inf).argmin()
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        max_step = min(upper[i] - dual_coef[i], dual_coef[j] - lower[j])
        step = np.clip((gradient[i] - gradient[j]) / curvature, 0, max_step)
        dual_coef[[i, j]] += [step, -step]
    return signs @ dual_coef - dual_coef @ kernel @ dual_coef / 2


def fit_ridge(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    centered = x - x.mean(0)
    w = np.linalg.solve(centered.T @ centered + np.eye(x.shape[1]), centered.T @ y)
    return y.mean() - x.mean(0) @ w, w


def lasso_loss(x: np.ndarray, y: np.ndarray, intercept: float, w: np.ndarray) -> float:
    return ((y - intercept - x @ w) ** 2).mean() / 2 + np.abs(w).sum()


def fit_lasso(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit lasso regression using coordinate descent."""
    centered = x - x.mean(0)
    gram = centered.T @ centered / len(x)
    xty = centered.T @ y / len(x)
    w = np.zeros(x.shape[1])
    for _ in range(3000):
        for j in np.flatnonzero(gram.diagonal() > 1e-12):
            rho = xty[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = math.copysign(max(abs(rho) - 1, 0), rho) / gram[j, j]
    return y.mean() - x.mean(0) @ w, w


def r_squared(actual: Sequence[float], predicted: Sequence[float]) -> float:
    return 1 - np.mean(np.subtract(actual, predicted) ** 2) / np.var(actual)
