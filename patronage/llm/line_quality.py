"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own make-up and that of the lines
beside it; neighbouring labels influence each other through the chain. A
document's quality is the mean probability of its lines being good, weighted
by their length and calibrated on labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Byte classes counted in each line.
UPPER, LOWER, DIGIT, SPACE, STOP, CALL, SYMBOL, WIDE = range(8)
OWN_FEATURES = 9
# Chains are fitted in stretches of at most so many lines, and to at most so many
# stretches of a document, evenly spread.
STRETCH = 48
STRETCHES = 20


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, SYMBOL, np.int64)
    for chars, kind in ((range(65, 91), UPPER), (range(97, 123), LOWER), (range(48, 58), DIGIT),
                        (b" \t\r\x0b\x0c\n", SPACE), (b".,;:'\"()-", STOP), (b"!?", CALL),
                        (range(128, 256), WIDE)):
        kinds[list(chars)] = kind
    return kinds


BYTE_CLASSES = _byte_classes()


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and byte length of every line; a null or empty text is one
    empty line.

    A line's features are the shares of its character classes, its length,
    its mean word length and the share of distinct words, followed by the same
    of the line before and of the line after (its own where there is none).
    """
    data = (text or "").encode("utf-8", "replace")
    lines = data.split(b"\n")
    codes = np.frombuffer(data, np.uint8)
    line = np.cumsum(codes == 10) if len(codes) else np.zeros(0, np.int64)
    count = np.bincount(line * 8 + BYTE_CLASSES[codes], minlength=8 * len(lines)).reshape(-1, 8)
    words = [w.split() for w in lines]
    number = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    size = np.array([len(x) for x in lines])
    shown = np.maximum(size - count[:, SPACE], 1)
    own = np.column_stack([
        np.log1p(size) / 5, count[:, UPPER] / np.maximum(count[:, UPPER] + count[:, LOWER], 1),
        count[:, DIGIT] / shown, count[:, STOP] / shown, count[:, CALL] / shown,
        count[:, SYMBOL] / shown, count[:, WIDE] / shown,
        distinct / np.maximum(number, 1), np.minimum(size / np.maximum(number, 1), 40) / 10,
    ])
    before, after = np.vstack([own[:1], own[:-1]]), np.vstack([own[1:], own[-1:]])
    return np.hstack([own, before, after]).astype(np.float32), size


@dataclass(frozen=True)
class LineModel:
    """A fitted chain: feature scales and weights, the log weight of each step
    from one label to the next (0 bad, 1 good), and the calibration of a
    document's mean. Without weights every document scores ``base``."""

    base: float
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None
    slope: float = 1.0
    shift: float = 0.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _running_products(steps: np.ndarray, longest: int) -> np.ndarray:
    """The product of each 2 x 2 matrix (along the last axis) with all before
    it, up to a factor. Every pass doubles how far back the products reach."""
    reach = 1
    while reach < longest:
        before, after = steps[..., :-reach], steps[..., reach:]
        product = before[:, :1] * after[:1] + before[:, 1:] * after[1:]
        steps = np.concatenate([steps[..., :reach], product / product.sum((0, 1))], axis=2)
        reach *= 2
    return steps


def chain_marginals(odds: np.ndarray, lines: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``odds`` holds each line's own log odds of being good, chain after chain;
    ``lines`` the chains' lengths (1 or more). Returns each line's probability
    of being good, and for each line but a chain's first the four joint
    probabilities with the line before (zeros for a first line).

    Both directions are running products of one matrix per line, so the work
    grows with the lines times the logarithm of the longest chain. A matrix of
    equal rows forgets what comes before it and so starts a chain.
    """
    first = np.cumsum(lines) - lines
    good = _sigmoid(odds)
    own = np.stack([1 - good, good])
    onward = np.exp(steps - steps.max())[:, :, None] * own
    forward = onward.copy()
    forward[:, :, first] = own[:, first]
    ahead = _running_products(forward, lines.max()).sum(0)
    backward = np.ones_like(onward)
    backward[:, :, :-1] = onward[:, :, 1:]
    backward[:, :, first + lines - 1] = 1
    behind = _running_products(backward.transpose(1, 0, 2)[:, :, ::-1], lines.max())[:, :, ::-1].sum(0)
    both = ahead * behind
    joint = np.zeros_like(onward)
    joint[:, :, 1:] = ahead[:, None, :-1] * onward[:, :, 1:] * behind[:, 1:]
    joint[:, :, first] = 0
    joint /= np.maximum(joint.sum((0, 1)), 1e-300)
    return both[1] / both.sum(0), joint.transpose(2, 0, 1)


def document_means(model: LineModel, features: np.ndarray, sizes: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each document's length-weighted mean probability of its lines being good."""
    odds = ((features - model.centre) / model.scale) @ model.weights[1:] + model.weights[0]
    good, _ = chain_marginals(odds, lines, model.steps)
    weight = np.maximum(sizes, 1)
    starts = np.cumsum(lines) - lines
    return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def fit_lines(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
              rounds: int = 200, ridge: float = 1e-3) -> LineModel:
    """Fit the chain to documents given as ``line_features``; every line takes
    its document's label, and every document counts the same.

    With no documents, or labels of one kind only, the model scores every
    document with the share of label 1 (0.5 without documents).
    """
    labels = np.asarray(labels, float)
    if len(labels) == 0 or labels.min() == labels.max():
        return LineModel(float(labels.mean()) if len(labels) else 0.5)
    lines = np.array([len(s) for _, s in documents])
    x = np.vstack([f for f, _ in documents]).astype(float)
    sizes = np.concatenate([s for _, s in documents])
    centre, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - centre) / scale
    x = np.column_stack([np.ones(len(x)), x])
    y, share = np.repeat(labels, lines), np.repeat(1 / lines, lines) / len(lines)
    chains = np.concatenate([np.diff([*range(0, n, STRETCH), n]) for n in lines])
    later = np.ones(len(y), bool)
    later[np.cumsum(chains) - chains] = False
    seen = np.zeros((2, 2))
    for k in (0, 1):
        seen[k, k] = share[later & (y == k)].sum()
    theta, m, v = np.zeros(x.shape[1] + 4), 0.0, 0.0
    for step in range(1, rounds + 1):  # Adam on the regularised log likelihood
        good, joint = chain_marginals(x @ theta[:-4], chains, theta[-4:].reshape(2, 2))
        slope = np.concatenate([x.T @ (share * (y - good)),
                                (seen - joint.transpose(1, 2, 0) @ share).ravel()]) - ridge * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta += 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    chain = LineModel(float(labels.mean()), centre, scale, theta[:-4], theta[-4:].reshape(2, 2))
    means = _log_odds(document_means(chain, np.vstack([f for f, _ in documents]), sizes, lines))
    z, ab = np.column_stack([means, np.ones(len(means))]), np.array([0.5, 0.0])
    for _ in range(50):  # Newton steps of a logistic regression
        p = _sigmoid(z @ ab)
        ab = ab + np.linalg.solve((z.T * (p * (1 - p))) @ z + 1e-3 * np.eye(2),
                                  z.T @ (labels - p) - 1e-3 * ab)
    return LineModel(chain.base, centre, scale, chain.weights, chain.steps, float(ab[0]), float(ab[1]))


def _spread(lines: np.ndarray) -> np.ndarray:
    """At most ``STRETCHES`` stretches of a document's lines, evenly spread."""
    starts = np.arange(0, len(lines), STRETCH)
    if len(starts) <= STRETCHES:
        return lines
    chosen = starts[np.linspace(0, len(starts) - 2, STRETCHES).astype(int)]
    return np.concatenate([lines[at:at + STRETCH] for at in chosen])


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> LineModel:
    """Fit a model to labelled documents, whose line features are collected:
    pass a bounded sample (see ``training_sample``). Of a text with very many
    lines a bounded number, spread over the text, takes part. Rows with a null label
    are left out."""

    def of(texts: pa.Array) -> pa.Array:
        found = [line_features(t.as_py()) for t in texts]
        return pa.array([_spread(np.column_stack(f)).astype(np.float32).tobytes() for f in found], pa.binary())

    rows = (labelled.where(F.col(label_col).isNotNull())
            .select(F.arrow_udf(of, "binary")(text_col).alias("f"), F.col(label_col).alias("y")).collect())
    rows.sort(key=lambda r: (r["y"], bytes(r["f"])))  # the fit doesn't depend on the order of tasks
    tables = [np.frombuffer(r["f"], np.float32).reshape(-1, 3 * OWN_FEATURES + 1) for r in rows]
    documents = [(t[:, :-1], t[:, -1]) for t in tables]
    return fit_lines(documents, np.array([r["y"] for r in rows]))


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    label_col: str = "quality", size: int = 4000) -> DataFrame:
    """At most ``size`` labelled documents, chosen by a hash of their ID.

    ``labels`` has one row for each labelled ID; the chosen rows are few
    enough by this bound to be sent to every task."""
    chosen = (labels.select(F.col(id_col).alias("chosen_id"), F.col(label_col).alias("label"))
              .where("label is not null").orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(size))
    return (docs.join(F.broadcast(chosen), docs[id_col] == chosen["chosen_id"])
            .select(docs["text"].alias("text"), chosen["label"].alias(label_col)))


def quality_score(text: Column, model: LineModel) -> Column:
    """The probability that a whole text is of good quality, from 0 to 1.

    Null and empty texts score like one empty line. Equal texts score alike.
    """

    def scored(texts: list[str | None]) -> np.ndarray:
        if model.weights is None:
            return np.full(len(texts), model.base)
        documents = [line_features(t) for t in texts]
        lines = np.array([len(s) for _, s in documents])
        means = document_means(model, np.vstack([f for f, _ in documents]),
                               np.concatenate([s for _, s in documents]), lines)
        return _sigmoid(model.slope * _log_odds(means) + model.shift)

    def of(texts: pa.Array) -> pa.Array:
        parts = [scored(texts.slice(at, 1000).to_pylist()) for at in range(0, len(texts), 1000)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return F.arrow_udf(of, "double")(text)
