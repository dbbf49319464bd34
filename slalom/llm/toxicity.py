"""Toxicity by a classifier chain.

The categories are predicted one after another.  Each has a logistic regression over the words and word starts that a
text contains and over the probabilities of the categories before it.  Word starts stand for words of many endings, each
of them rare; whether they occur once, again, or often for the text's length are marks of their own.  In training, those probabilities come from models that did
not see the row (out-of-fold), so a later model learns how far an earlier one can be trusted.  The penalty is the
one with the best out-of-fold loss.  The rejection threshold is the one with the best F score on the last category's out-of-fold probabilities, with precision counting
double, as a lost clean text is worse than a toxic one that stays.

The chain is fitted, in one task, on at most ``MAX_LABELLED`` labelled documents, chosen by a hash of their id; scoring
covers every document and its whole text.  A null text has no words.  Rows without a label in one of the categories are
not used for training, and without both kinds of rows in the last category nothing is rejected.  Rows that repeat a
document are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import text_of
from .runs import mixed, text_blocks

MAX_LABELLED = 10_000
FOLDS = 3
BUCKETS_LOG2 = 20
HEADS = (5, 7)
MARKS = 3
OFTEN = 0.01
PENALTIES = (0.005, 0.0025)
REFIT = 0.02
STEPS = 300
# Of the ASCII characters only letters belong to words; the rest separates them.
_CLEAN = {b: " " for b in range(128) if not chr(b).isalpha()}


def _columns(owner: np.ndarray, bucket: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The marks found among ``buckets``: text number and place in ``buckets`` of each."""
    place = np.full(MARKS << BUCKETS_LOG2, -1, np.int32)
    place[buckets] = np.arange(len(buckets))
    at = place[bucket]
    return owner[at >= 0], at[at >= 0]


@dataclass
class Model:
    """One category's regression: word buckets with a weight, weights of earlier categories, and the constant."""

    buckets: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float

    def probability(self, owner: np.ndarray, bucket: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Of each text, by its marks and by the probabilities of the categories before."""
        rows, at = _columns(owner, bucket, self.buckets)
        return 1 / (1 + np.exp(-(np.bincount(rows, self.weights[at], len(earlier)) + earlier @ self.earlier + self.constant)))


@dataclass
class Chain:
    models: list[Model]
    threshold: float


def _mark_buckets(texts: Iterable[str | None], models: Sequence[Model] = ()) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts: their number, then text number and bucket of each mark of a text; only what ``models`` use, if given.

    A word, or the first 5 or 7 bytes of one, marks a text that holds it, holds it again, and holds it again as a
    hundredth of all words or more.
    """
    used = np.full(1 << BUCKETS_LOG2, not models)
    for model in models:
        used[model.buckets // MARKS] = True
    for count, owner, words in text_blocks(((text or "").lower().translate(_CLEAN) for text in texts), HEADS):
        length, found = np.bincount(owner, minlength=count), []
        for k, hashes in enumerate(words.T):
            # A salt for each column keeps a word apart from the start of others.
            bucket = (mixed(hashes + np.uint64(k)) >> np.uint64(64 - BUCKETS_LOG2)).astype(np.int64)
            at = np.flatnonzero((hashes != 0) & used[bucket])
            found.append((owner[at] << BUCKETS_LOG2) | bucket[at])
        pairs, n = np.unique(np.concatenate(found), return_counts=True)
        owner, bucket = pairs >> BUCKETS_LOG2, (pairs & ((1 << BUCKETS_LOG2) - 1)) * MARKS
        again = n > 1
        often = again & (n >= OFTEN * length[owner])
        yield count, np.concatenate((owner, owner[again], owner[often])), \
            np.concatenate((bucket, bucket[again] + 1, bucket[often] + 2))


class _Marked:
    """The matrix of a fit: a 0/1 column for each mark, kept as the places of its ones, then a few full columns."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, width: int, full: np.ndarray):
        self.rows, self.columns, self.width, self.full = rows, columns, width, full
        self.by_row, self.by_column = self._lists(rows, columns, len(full)), self._lists(columns, rows, width)

    @staticmethod
    def _lists(owner: np.ndarray, item: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        sizes = np.bincount(owner, minlength=count)
        held = np.flatnonzero(sizes)
        return item[np.argsort(owner, kind="stable")], held, (np.cumsum(sizes) - sizes)[held], count

    @staticmethod
    def _sums(values: np.ndarray, items: np.ndarray, held: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
        sums = np.zeros(count, np.float32)
        if len(held):
            sums[held] = np.add.reduceat(values[items], starts)
        return sums

    def of_rows(self, weights: np.ndarray) -> np.ndarray:
        """Each row's sum of its columns' weights."""
        return self._sums(weights, *self.by_row) + self.full @ weights[self.width:]

    def of_columns(self, values: np.ndarray) -> np.ndarray:
        """Each column's sum of its rows' values."""
        return np.concatenate((self._sums(values, *self.by_column), values @ self.full))

    def only(self, chosen: np.ndarray) -> _Marked:
        marks = chosen[:self.width]
        kept = marks[self.columns]
        return _Marked(self.rows[kept], (np.cumsum(marks) - 1)[self.columns[kept]], marks.sum(), self.full[:, chosen[self.width:]])


def _descend(x: _Marked, target: np.ndarray, weights: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Logistic regression with absolute and squared penalty, by accelerated proximal steps."""
    direction, size = np.ones(len(weights), np.float32), 1.0
    for _ in range(20):
        direction = x.of_columns(x.of_rows(direction))
        size = np.linalg.norm(direction)
        direction /= size
    step = 1 / (0.3 * size / len(target) + penalty.max())
    ahead, before, speed = weights, weights, 1.0
    for _ in range(STEPS):
        slope = x.of_columns(1 / (1 + np.exp(-x.of_rows(ahead))) - target) / len(target) + penalty * ahead
        moved = ahead - step * slope
        weights = (np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)).astype(np.float32)
        faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
        ahead, before, speed = (weights + (speed - 1) / faster * (weights - before)).astype(np.float32), weights, faster
    return weights


def _fit(owner: np.ndarray, bucket: np.ndarray, earlier: np.ndarray, y: np.ndarray, use: np.ndarray, least: float) -> Model:
    """A regression that chooses its marks at the penalty ``least`` and fits the chosen ones anew at a light penalty.

    Marks whose own gradient at the constant model is far below the penalty would get no weight and are left out.
    """
    rate = np.clip(y[use].mean(), 1e-3, 1 - 1e-3)
    pull = np.bincount(bucket, ((y - rate) * use)[owner], MARKS << BUCKETS_LOG2) / use.sum()
    buckets = np.flatnonzero(np.abs(pull) > least / 2)
    rows, columns = _columns(owner, bucket, buckets)
    k, kept = len(buckets), use[rows]
    x = _Marked((np.cumsum(use) - 1)[rows[kept]], columns[kept], k,
                np.column_stack((earlier[use], np.ones(use.sum()))).astype(np.float32))
    target, penalty = y[use].astype(np.float32), np.full(k + x.full.shape[1], least, np.float32)
    penalty[-1] = 0
    weights = np.zeros(len(penalty), np.float32)
    weights[-1] = np.log(rate / (1 - rate))
    weights = _descend(x, target, weights, penalty)
    chosen = weights != 0
    chosen[-1] = True
    weights[chosen] = _descend(x.only(chosen), target, weights[chosen], REFIT * penalty[chosen])
    weights = weights.astype(float)
    used = weights[:k] != 0
    return Model(buckets[used], weights[:k][used], weights[k:-1], float(weights[-1]))


def _loss(p: np.ndarray, y: np.ndarray) -> float:
    return -float(np.log(np.clip(np.where(y > 0, p, 1 - p), 1e-6, 1)).mean())


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability, in hundredths, with the best F0.5; of equal ones the middle."""
    steps = np.arange(1, 100) / 100
    f = np.array([1.25 * (y * (p >= t)).sum() / max(1, 0.25 * y.sum() + (p >= t).sum()) for t in steps])
    return float(np.median(steps[f >= f.max() - 1e-9]))


def train(texts: Sequence[str | None], labels: np.ndarray, folds: np.ndarray) -> Chain | None:
    """Fit the chain on texts with one column of 0/1 labels for each category, in chain order."""
    if len(labels) == 0 or len(np.unique(labels[:, -1])) < 2:
        return None
    done, owners, buckets = 0, [], []
    for count, owner, bucket in _mark_buckets(texts):
        owners.append((owner + done).astype(np.int32))
        buckets.append(bucket.astype(np.int32))
        done += count
    owner, bucket = np.concatenate(owners), np.concatenate(buckets)
    models, earlier = [], np.zeros((len(labels), 0))
    for y in labels.T.astype(float):
        tried = []
        for penalty in PENALTIES:
            unseen = np.zeros(len(y))
            for fold in np.unique(folds):
                out = folds == fold
                model = _fit(owner, bucket, earlier, y, ~out | out.all(), penalty)
                unseen[out] = model.probability(owner, bucket, earlier)[out]
            tried.append((_loss(unseen, y), penalty, unseen))
        _, penalty, unseen = min(tried, key=lambda t: t[:2])
        models.append(_fit(owner, bucket, earlier, y, np.ones(len(y), bool), penalty))
        earlier = np.column_stack((earlier, unseen))
    return Chain(models, _best_threshold(earlier[:, -1], labels[:, -1]))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
              text_col: str = "text", max_labelled: int = MAX_LABELLED) -> Chain | None:
    """Fit on the labelled documents; None where the last category does not have both kinds of rows."""
    known = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("int").alias(f"is_{k}") for k, c in enumerate(categories)]) \
        .dropna().dropDuplicates(["id"]).join(docs.select(F.col(id_col).alias("id")).distinct(), "id")
    sample = known.orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).join(F.broadcast(sample), "id")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = pd.concat([*batches, pd.DataFrame({"id": [], "text": []})]).drop_duplicates("id").sort_values("id")
        folds = np.random.default_rng(3).integers(0, FOLDS, len(batch))
        chain = train(list(batch["text"]), batch[[f"is_{k}" for k in range(len(categories))]].to_numpy(), folds)
        for model in chain.models if chain else []:
            yield pd.DataFrame({"buckets": [model.buckets], "weights": [model.weights], "earlier": [model.earlier],
                                "constant": [model.constant], "threshold": [chain.threshold]})

    fitted = rows.repartition(1).mapInPandas(
        fit, "buckets array<long>, weights array<double>, earlier array<double>, constant double, threshold double").collect()
    models = [Model(np.array(r["buckets"], np.int64), np.array(r["weights"]), np.array(r["earlier"]), r["constant"]) for r in fitted]
    return Chain(models, fitted[0]["threshold"]) if fitted else None


def score_texts(texts: Iterable[str | None], chain: Chain) -> np.ndarray:
    """One row of probabilities for each text, in chain order."""
    rows = [np.zeros((0, len(chain.models)))]
    for count, owner, bucket in _mark_buckets(texts, chain.models):
        earlier = np.zeros((count, 0))
        for model in chain.models:
            earlier = np.column_stack((earlier, model.probability(owner, bucket, earlier)))
        rows.append(earlier)
    return np.concatenate(rows)


def score(docs: DataFrame, chain: Chain | None, text_col: str = "text", out: str = "probabilities") -> DataFrame:
    """The documents with the probabilities of all categories, in chain order, in the column ``out``."""
    @F.pandas_udf("array<double>")
    def probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(score_texts(texts, chain)), dtype=object)

    return docs.withColumn(out, probabilities(text_of(text_col)) if chain else F.array().cast("array<double>"))


def drop_toxic(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The documents, unchanged, without those whose last category reaches the chain's threshold."""
    chain = fit_chain(docs, labels, categories, id_col, text_col)
    if chain is None:
        return docs
    return score(docs, chain, text_col, "_toxicity").filter(F.element_at("_toxicity", -1) < chain.threshold).drop("_toxicity")
