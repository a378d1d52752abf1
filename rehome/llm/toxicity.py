"""Toxicity scores by weak supervision.

Words and word beginnings that mark toxic texts are collected from a bounded
sample of reviewed documents and dealt into lexicons and pattern lists, each of
which votes on every sampled text. A generative model estimates how often each
voter is right and which voters merely repeat each other, and turns the votes,
with the review where there is one, into a probability of being toxic. These
probabilities train a linear classifier on the same words and beginnings, which
then scores whole texts in one pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Reviewed documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Size of the vocabulary: the terms that mark toxic texts most clearly. Weaker ones would fit the sample's chance.
MAX_TERMS = 4_000
#: Lengths of the word beginnings that serve as patterns; they are written with a trailing hyphen.
BEGINNINGS = (4, 5, 6)
LEXICONS, PATTERN_LISTS = 16, 8
#: Log odds of every text if nothing is known of toxic ones.
NO_EVIDENCE = -7.0
WORDS = re.compile(r"[^\W\d_]+")


def text_terms(text: str | None) -> set[str]:
    """The distinct lower-case words of a text and their beginnings."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {word[:n] + "-" for word in words for n in BEGINNINGS if len(word) >= n}


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


@dataclass
class LabelModel:
    """What is known of the voters: how often each fires on toxic and on clean texts, and its weight."""

    prior: float
    on_toxic: np.ndarray
    on_clean: np.ndarray
    weight: np.ndarray

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        fires = np.log(self.on_toxic / self.on_clean)
        silent = np.log((1 - self.on_toxic) / (1 - self.on_clean))
        return np.log(self.prior / (1 - self.prior)) + votes @ (self.weight * fires) + (1 - votes) @ (self.weight * silent)


def fit_label_model(votes: np.ndarray, reviews: np.ndarray, rounds: int = 25) -> tuple[LabelModel, np.ndarray]:
    """Fit voters by expectation maximisation; returns the model and each row's probability.

    ``votes`` is 0 or 1 for every row and voter, ``reviews`` 0, 1 or NaN. A
    review counts as one more voter whose error rate is estimated too. Voters
    that agree beyond what the label explains share one voice: each is weighed
    by one over the sum of its correlations given the label.
    """
    known = ~np.isnan(reviews)
    belief = np.where(known, reviews, np.nanmean(reviews) if known.any() else 0.5)
    wrong = 0.01
    for _ in range(rounds):
        toxic, clean = belief.sum(), (1 - belief).sum()
        on_toxic = (belief @ votes + 0.5) / (toxic + 1)
        on_clean = ((1 - belief) @ votes + 0.5) / (clean + 1)
        rest = votes - np.outer(belief, on_toxic) - np.outer(1 - belief, on_clean)
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        correlation = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread))
        np.fill_diagonal(correlation, 1)
        model = LabelModel(float(np.clip((toxic + 0.5) / (len(votes) + 1), 1e-4, 1 - 1e-4)), on_toxic, on_clean,
                           1 / correlation.sum(axis=0))
        odds = model.log_odds(votes)
        odds[known] += np.where(reviews[known] == 1, 1, -1) * np.log((1 - wrong) / wrong)
        belief = _logistic(odds)
        if known.any():
            wrong = float(np.clip(np.abs(belief - reviews)[known].mean(), 0.001, 0.2))
    return model, belief


def fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, width: int, penalty: float = 2e-4,
               steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features given as (row, column) pairs; the target is a probability.

    Accelerated gradient steps, scaled by how often each feature occurs.
    """
    n = max(1, len(target))
    scale = 1 / (np.bincount(columns, minlength=width) / n + penalty * 10) ** 0.5
    per_row = np.bincount(rows, weights=scale[columns] ** 2, minlength=n)
    step = 4 / (1 + np.mean(per_row) + per_row.max(initial=0) ** 0.5)
    mean = float(np.clip(target.mean() if len(target) else 0.5, 1e-3, 1 - 1e-3))
    weight, bias = np.zeros(width), np.log(mean / (1 - mean))
    ahead, ahead_bias = weight, bias
    for t in range(steps):
        odds = np.bincount(rows, weights=(scale * ahead)[columns], minlength=n) + ahead_bias
        error = _logistic(odds[:len(target)]) - target
        slope = np.bincount(columns, weights=error[rows], minlength=width) * scale / n + penalty * ahead
        new, new_bias = ahead - step * slope, ahead_bias - step * error.sum() / n
        push = t / (t + 3)
        ahead, ahead_bias = new + push * (new - weight), new_bias + push * (new_bias - bias)
        weight, bias = new, new_bias
    return weight * scale, float(bias)


@dataclass
class ToxicityModel:
    """A linear classifier over words and word beginnings."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | Column) -> Column:
        """The probability that a text is toxic; NULL and texts without known words get the base rate."""
        weights, bias = self.weights, self.bias

        @pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            get = weights.get
            return pd.Series(_logistic(np.array(
                [bias + sum(get(term, 0.0) for term in weights.keys() & text_terms(text)) for text in texts], float)))

        return scored(F.col(text) if isinstance(text, str) else text)


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"]):
            (toxic if label == 1 else clean).update(text_terms(text))
        terms = list(toxic.keys() | clean.keys())
        yield pd.DataFrame({"term": pd.Series(terms, dtype=object), "toxic": [toxic[t] for t in terms],
                            "clean": [clean[t] for t in terms]})


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Train on at most ``sample_rows`` reviewed documents.

    ``labels`` holds 0 or 1 for some ids; other values and NULL are left out,
    and of several labels of one document the highest counts. Pass only
    documents and labels that may be learned from. If the reviews name no toxic
    document, or no word marks at least two toxic ones, nothing speaks against
    any text: the model then scores all alike, close to zero.
    """
    reviewed = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
                .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")))
    chosen = reviewed.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    # The sample is bounded, so its ids can be sent to every executor.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    counts = (sample.select("text", "label")
              .mapInPandas(_term_counts, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 1"))
    totals = reviewed.agg(F.avg("label")).first()[0]
    if not totals:
        return ToxicityModel({}, NO_EVIDENCE)
    excess = F.col("toxic") - totals * (F.col("toxic") + F.col("clean"))
    strength = excess / F.sqrt(F.col("toxic") + 3 * F.col("clean"))
    best = counts.where(excess > 0).orderBy(strength.desc(), "term").limit(MAX_TERMS)
    terms = {row["term"]: i for i, row in enumerate(best.select("term").toLocalIterator())}
    if not terms:
        return ToxicityModel({}, NO_EVIDENCE)

    @pandas_udf("array<int>")
    def known_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(terms[t] for t in terms.keys() & text_terms(text)) for text in texts], dtype=object)

    found = sample.select("id", "label", known_terms("text").alias("terms")).toPandas().sort_values("id")
    reviews = found["label"].to_numpy(float, na_value=np.nan)
    lengths = found["terms"].map(len).to_numpy(int)
    rows = np.repeat(np.arange(len(found)), lengths)
    columns = np.concatenate([np.asarray(t, int) for t in found["terms"]]) if len(found) else np.empty(0, int)

    votes = np.zeros((len(found), LEXICONS + PATTERN_LISTS))
    voter = np.empty(len(terms), int)
    dealt = [0, 0]
    for term, i in terms.items():
        pattern = term.endswith("-")
        voter[i] = LEXICONS + dealt[1] % PATTERN_LISTS if pattern else dealt[0] % LEXICONS
        dealt[pattern] += 1
    strong = columns < max(1, len(terms) // 10)
    votes[rows[strong], voter[columns[strong]]] = 1
    _, belief = fit_label_model(votes, reviews)
    weights, bias = fit_linear(rows, columns, belief, len(terms))
    return ToxicityModel({term: float(weights[i]) for term, i in terms.items()}, bias)
