"""Text quality from weak labels: heuristic labellers, their estimated accuracies, and a hashed linear scorer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.sampling import bounded_sample
from streamlens.llm.shingles import chunks, span_hashes, word_spans

FIT_ROWS = 10_000
FEATURES = 512
KEEP_SCORE = 0.5
MIN_WORDS = 20
PRIOR = 4.0  # log-odds that a text is good before any of its words is seen
SCALE = 10.0

# Each labeller calls a text good up to the first share and bad from the second; between them it abstains.
LABELLERS = {
    "repeats": (0.08, 0.15),   # words equal to the word before
    "echoes": (0.08, 0.15),    # words equal to the word two before
    "symbols": (0.03, 0.08),   # words with signs that prose doesn't use
    "capitals": (0.12, 0.30),  # words in capitals
    "piled": (0.05, 0.15),     # words that end in two signs
    "breaks": (0.01, 0.05),    # words without a letter or digit
    "unended": (0.97, 0.995),  # words that don't end a sentence
}

# How often a labeller is expected to vote bad, good or to abstain: on good texts, on bad texts.
BELIEF = ((0.01, 0.94, 0.05), (0.45, 0.45, 0.10))

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in "#$%&*+/<=>@\\^_`{|}~"]] = True
_END = np.zeros(256, bool)
_END[[ord(c) for c in ".!?"]] = True


def _per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)


def describe(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shares per text in the order of LABELLERS, two feature numbers per word, and the words per text.

    The features are hashes of a word's form (first and last byte class,
    length, capitals, whether it repeats the word before) and of its form with
    that of the word before, so they carry over to words never seen.
    """
    data, starts, ends, counts = word_spans(encoded)
    if not len(starts):
        return np.zeros((len(encoded), len(LABELLERS))), np.zeros((0, 2), np.int64), counts

    def inside(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks[data])])
        return sums[ends] - sums[starts]

    length, letters, upper = ends - starts, inside(_LETTER), inside(_UPPER)
    hashes = span_hashes(data, starts, ends)
    first = np.zeros(len(starts), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    repeat = np.append(False, hashes[1:] == hashes[:-1]) & ~first
    echo = np.append([False, False], hashes[2:] == hashes[:-2])[:len(first)] & ~first & ~np.append(False, first[:-1])
    signs, blank = inside(_SIGN) > 0, letters + inside(_DIGIT) == 0
    capital = (upper >= 2) & (upper * 2 > letters)
    last, plain = data[ends - 1], _LETTER | _DIGIT
    piled = (length > 2) & ~plain[last] & ~plain[data[ends - 2]]
    shares = np.stack([_per_text(v, counts) for v in (repeat, echo, signs, capital, piled, blank, ~_END[last])], axis=1)
    form = ((np.where(_LETTER[last], 1, last).astype(np.int64) * 8 + np.minimum(length // 3, 7)) * 16
            + _UPPER[data[starts]] * 8 + capital * 4 + signs * 2 + repeat)
    pair = form * 65_537 + np.append(0, np.where(first[1:], 0, form[:-1]))
    features = np.stack([form * 2_654_435_761 % 4_294_967_291, pair * 2_246_822_519 % 4_294_967_291], axis=1) % FEATURES
    return shares, features, counts


def votes(shares: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Votes of the labellers as 0 (bad), 1 (good) or 2 (abstains); all abstain on short texts."""
    good, bad = np.array(list(LABELLERS.values())).T
    out = np.where(shares >= bad, 0, np.where(shares <= good, 1, 2))
    out[counts < MIN_WORDS] = 2
    return out


def label_model(patterns: np.ndarray, n: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability that a text with each vote pattern is good, by expectation-maximisation.

    Labellers vote independently given the true quality. Each step estimates
    how often every labeller votes each way on good and on bad texts, then how
    probable good is given all votes. BELIEF counts as a tenth of the texts, so
    labellers that notice different faults aren't outvoted by the silent ones.
    """
    good = np.where((patterns == 0).any(axis=1), 0.1, 0.95)
    belief, base = np.array(BELIEF), 0.1 * n.sum()
    for _ in range(steps):
        prior = np.clip((good @ n + 1) / (n.sum() + 2), 0.01, 0.99)
        odds = np.full(len(patterns), np.log(prior / (1 - prior)))
        for votes_of in patterns.T:
            rate = [[(w[votes_of == v].sum() + base * belief[k, v]) / (w.sum() + base) for v in range(3)]
                    for k, w in enumerate((good * n, (1 - good) * n))]
            odds += np.log(rate[0])[votes_of] - np.log(rate[1])[votes_of]
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 12, decay: float = 0.5) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-4)[:, None]).T @ x + decay * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, x.T @ (p - y) + decay * weights)
    return weights


@dataclass
class QualityModel:
    """Weights per hashed feature, and the bias last."""

    weights: np.ndarray

    def scores(self, texts) -> np.ndarray:
        """Probability that each text is good; one of few words leans to the prior."""
        parts = [np.zeros(0)]
        for run in chunks(texts):
            _, features, counts = describe(run)
            own = _per_text(self.weights[features].sum(axis=1), counts) * SCALE + self.weights[-1]
            known = np.minimum(counts / MIN_WORDS, 1)
            parts.append(known * np.clip(own, -8, 8) + (1 - known) * PRIOR)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts), -30, 30)))


def fit_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn the scorer without labels.

    The accuracies come from the votes on all documents, counted per pattern
    (at most 3^7). The linear scorer is fitted on about ``fit_rows`` documents,
    labelled with the probabilities of their patterns.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def patterns(batches):
        for batch in batches:
            for run in chunks(batch["text"]):
                shares, _, counts = describe(run)
                yield pd.DataFrame({"pattern": votes(shares, counts) @ 3 ** np.arange(len(LABELLERS))})

    def examples(batches):
        for batch in batches:
            for run in chunks(batch["text"]):
                shares, features, counts = describe(run)
                text = np.repeat(np.arange(len(run)), counts)
                x = np.zeros((len(run), FEATURES), np.float32)
                np.add.at(x, (np.repeat(text, 2), features.ravel()), 1)
                x *= (SCALE / np.maximum(counts, 1))[:, None]
                yield pd.DataFrame({"pattern": votes(shares, counts) @ 3 ** np.arange(len(LABELLERS)),
                                    "x": [v.tobytes() for v in x]})[counts >= MIN_WORDS]

    seen = rows.select("text").mapInPandas(patterns, "pattern long").groupBy("pattern").count().toPandas()
    split = seen["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = dict(zip(seen["pattern"], label_model(split, seen["count"].to_numpy(float))))
    sample = bounded_sample(rows, "id", fit_rows, int(seen["count"].sum())).select("text").mapInPandas(
        examples, "pattern long, x binary").toPandas()
    if sample.empty:
        return QualityModel(np.append(np.zeros(FEATURES), PRIOR))
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(-1, FEATURES)
    return QualityModel(fit_linear(x, sample["pattern"].map(good).to_numpy(float)))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", to: str = "quality_score") -> DataFrame:
    """Add the probability that a text is good. Null and empty texts get the model's score of no words."""
    score = F.pandas_udf(lambda texts: pd.Series(model.scores(texts)), "double")
    return docs.withColumn(to, score(F.col(text_col)))


def document_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, score and kept (a score of at least 0.5 and any words).

    Repeated rows are scored alike, an empty table gives no rows, and other
    columns are ignored.
    """
    model = fit_quality(docs, id_col, text_col)
    scored = score_quality(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), model)
    return scored.select(F.col("id").alias(id_col), F.col("quality_score").alias("score"),
                         ((F.col("quality_score") >= KEEP_SCORE) & has_words("text")).alias("kept"))


def has_words(text_col: str):
    return F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the scorer keeps, with all their columns; texts aren't shuffled."""
    model = fit_quality(docs, id_col, text_col)
    return score_quality(docs, model, text_col, "__score").where(
        (F.col("__score") >= KEEP_SCORE) & has_words(text_col)).drop("__score")
