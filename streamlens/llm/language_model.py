"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.shingles import chunks, word_hashes
from streamlens.session import cut_lineage

LEAST_WORDS = 1_024     # words the model predicts by name in small corpora
WORDS_PER_ROOT = 4      # and in larger ones, times the square root of the training tokens
MOST_WORDS = 2 ** 20    # but no more, so that the model (300 MB then) fits into every task
DIMENSIONS = 24
BATCH = 256
NOISE = 64
HEAD_SHARE = 2 ** -21   # words at least this frequent are sent to all tasks: at most 2^21 of them
SLICE = 8_192           # tokens whose scores are computed together
END = np.uint64(1)      # stands for the end of a text among the word hashes
RARE, STOP = 0, 1       # numbers of rare words and of the end in the model


def text_tokens(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the number of tokens per text."""
    words, counts = word_hashes(encoded)
    return np.insert(words, np.cumsum(counts), END), counts + 1


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training: one in seven, by its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))


def token_counts(texts: DataFrame) -> DataFrame:
    """Count every token of the column ``text``, summed inside the tasks first."""
    def count(batches):
        for batch in batches:
            tokens = [text_tokens(run)[0] for run in chunks(batch["text"])]
            if tokens:
                token, n = np.unique(np.concatenate(tokens), return_counts=True)
                yield pd.DataFrame({"token": token.view(np.int64), "n": n})
    return texts.mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _log_shares(predicted: np.ndarray, outputs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Log of the share that each row's wanted output has among all outputs."""
    scores = predicted @ outputs.T
    # No score is larger than the longest vectors allow; only then could an exponential leave the range.
    if np.einsum("ij,ij->i", predicted, predicted).max() * np.einsum("ij,ij->i", outputs, outputs).max() > 60 ** 2:
        scores -= scores.max(axis=1, keepdims=True)
    found = scores[np.arange(len(wanted)), wanted]
    return found - np.log(np.exp(scores, out=scores).sum(axis=1))


def _logistic(scores: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(scores)), in place."""
    np.exp(scores, out=scores)
    scores += 1
    return np.reciprocal(scores, out=scores)


class LogBilinear:
    """P(word | two words before), from how well the sum of their mapped vectors matches each word's vector.

    Words are numbered by frequency, and neighbouring numbers form classes of
    about the square root of all words. A word's probability is that of its
    class times its share in the class, so its normaliser takes two small
    matrix products however many words there are.

    ``table`` holds, one below the other, the vectors of words one place before,
    of words two places before, of predicted words and of classes. The last
    column is the bias of what is predicted.
    """

    def __init__(self, frequencies: np.ndarray, seed: int = 1):
        """Unigram frequencies as biases, and small random vectors."""
        n = self.n = len(frequencies)
        self.width = int(np.ceil(np.sqrt(n)))
        classes = np.add.reduceat(frequencies, np.arange(0, n, self.width))
        self.noise = [(2 * n, frequencies), (3 * n, classes)]
        self.table = np.random.default_rng(seed).normal(0, 0.05, (3 * n + len(classes), DIMENSIONS + 1)).astype(np.float32)
        self.table[:n, -1], self.table[n:2 * n, -1] = 1, 0
        for first, shares in self.noise:
            self.table[first:first + len(shares), -1] = np.log(np.maximum(shares, 1e-9))
        self.past = np.zeros(len(self.table), np.float32)

    def train(self, before: np.ndarray, words: np.ndarray, seed: int, rate: float = 0.1) -> None:
        """One pass of noise-contrastive estimation.

        The model learns to tell the words that follow their contexts, and
        their classes, from ones drawn from the unigram distribution. A batch
        shares what is drawn, which makes the scores one matrix product. Step
        sizes adapt to each vector (AdaGrad).
        """
        random, table = np.random.default_rng(seed), self.table
        batches = -(-len(words) // BATCH)
        drawing = [(first, np.searchsorted(np.cumsum(shares[:-1]), random.random((batches, NOISE)), side="right"),
                    np.log(np.maximum(shares, 1e-9) * NOISE).astype(np.float32)) for first, shares in self.noise]
        for batch, at in enumerate(range(0, len(words), BATCH)):
            context, word = before[at:at + BATCH], words[at:at + BATCH]
            one, two = context[:, 0], self.n + context[:, 1]
            predicted = table[one] + table[two]
            change, rows, slopes = np.zeros_like(predicted), [one, two], []
            for (first, draws, log_noise), wanted in zip(drawing, (word, word // self.width)):
                drawn = draws[batch]
                right, wrong = table[first + wanted], table[first + drawn]
                up = _logistic(np.einsum("ij,ij->i", predicted, right) - log_noise[wanted])
                down = _logistic(log_noise[drawn] - predicted @ wrong.T)
                change += up[:, None] * right - down @ wrong
                rows += [first + wanted, first + drawn]
                slopes += [up[:, None] * predicted, -down.T @ predicted]
            change[:, -1] = 0
            self._step(np.concatenate(rows), np.concatenate([change, change, *slopes]), rate)

    def _step(self, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
        """Move vectors along their slopes; those of one vector are summed."""
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        rows, slopes = rows[starts], np.add.reduceat(slopes[order], starts)
        self.past[rows] += np.einsum("ij,ij->i", slopes, slopes) / slopes.shape[1]
        self.table[rows] += rate * slopes / np.sqrt(self.past[rows] + 1e-3)[:, None]

    def log_probabilities(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each word after the two before it."""
        out = np.empty(len(words))
        outputs, classes = self.table[2 * self.n:3 * self.n], self.table[3 * self.n:]
        order = np.argsort(words // self.width, kind="stable")
        ends = np.searchsorted(words[order] // self.width, np.arange(len(classes)), side="right")
        for k, (start, end) in enumerate(zip([0, *ends], ends)):
            for at in range(start, end, SLICE):
                rows = order[at:min(at + SLICE, end)]
                predicted = self.table[before[rows, 0]] + self.table[self.n + before[rows, 1]]
                members = outputs[k * self.width:(k + 1) * self.width]
                out[rows] = (_log_shares(predicted, classes, np.full(len(rows), k))
                             + _log_shares(predicted, members, words[rows] - k * self.width))
        return out


def _contexts(numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The two tokens before each token; the end of a text stands before its first words."""
    place = np.arange(len(numbers)) - np.repeat(np.cumsum(counts) - counts, counts)
    one = np.where(place >= 1, np.roll(numbers, 1), STOP)
    return np.stack([one, np.where(place >= 2, np.roll(numbers, 2), STOP)], axis=1)


class Words:
    """Frequent tokens with their counts; the ``named`` most frequent ones have a number in the model."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, named: int = LEAST_WORDS):
        order = np.argsort(tokens.view(np.uint64))
        self.tokens, self.counts = tokens.view(np.uint64)[order], counts[order]
        rank = np.lexsort((self.tokens, -self.counts))
        named = rank[self.tokens[rank] != END][:named]
        self.numbers = np.zeros(len(order), np.int32)
        self.numbers[named] = np.arange(2, len(named) + 2)
        self.numbers[self.tokens == END] = STOP
        self.size = len(named) + 2

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Model numbers and counts; both are 0 for tokens that aren't here."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int32), np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        found = self.tokens[at] == tokens
        return np.where(found, self.numbers[at], RARE), np.where(found, self.counts[at], 0)


def named_words(n_tokens: int) -> int:
    """How many words the model predicts by name after ``n_tokens`` training tokens."""
    return min(max(LEAST_WORDS, int(WORDS_PER_ROOT * n_tokens ** 0.5)), MOST_WORDS)


def least_count(counts: DataFrame, words: int) -> int:
    """A count that at least ``words`` words reach, or all words if there are fewer."""
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    reached = sizes["n"][sizes["words"].cumsum() >= words]
    return int(reached.iloc[0]) if len(reached) else 1


def learn(batches, words: Words, frequencies: np.ndarray):
    """Train on every token of the column ``text``: the change of each vector moved and the number of tokens.

    Changes are sent in half precision: their average over many tasks needs no more.
    """
    model, seen = LogBilinear(frequencies), 0
    with np.errstate(over="ignore"):  # an exponential beyond all numbers gives the right limit, 0
        for batch in batches:
            for run in chunks(batch["text"]):
                tokens, counts = text_tokens(run)
                numbers = words.look_up(tokens)[0]
                model.train(_contexts(numbers, counts), numbers, seen)
                seen += len(tokens)
    moved = np.flatnonzero(model.past)
    changes = (model.table[moved] - LogBilinear(frequencies).table[moved]).astype(np.float16)
    for at in range(0, len(moved), SLICE):
        yield pd.DataFrame({"place": moved[at:at + SLICE], "change": [c.tobytes() for c in changes[at:at + SLICE]],
                            "seen": seen})


def average_changes(batches):
    """For changes sorted by place: their average at each place, weighted by tokens seen."""
    place, total, weight = None, 0.0, 0
    for batch in batches:
        if not len(batch):
            continue
        places, seen = batch["place"].to_numpy(), batch["seen"].to_numpy()
        starts = np.flatnonzero(np.diff(places, prepend=places[0] - 1))
        changes = np.frombuffer(b"".join(batch["change"]), np.float16).reshape(len(batch), -1)
        totals, weights = np.add.reduceat(changes * seen[:, None].astype(float), starts), np.add.reduceat(seen, starts)
        places = places[starts]
        if place == places[0]:
            totals[0] += total
            weights[0] += weight
        elif place is not None:
            yield pd.DataFrame({"place": [place], "change": [(total / weight).astype(np.float32).tobytes()]})
        means = (totals[:-1] / weights[:-1, None]).astype(np.float32)
        yield pd.DataFrame({"place": places[:-1], "change": [m.tobytes() for m in means]})
        place, total, weight = places[-1], totals[-1], weights[-1]
    if place is not None:
        yield pd.DataFrame({"place": [place], "change": [(total / weight).astype(np.float32).tobytes()]})


def _train(texts: DataFrame, words, frequencies) -> LogBilinear:
    """Train in every task on its texts, and average each vector over the tasks that moved it."""
    changes = (texts.mapInPandas(lambda batches: learn(batches, words.value, frequencies.value),
                                 "place long, change binary, seen long")
               .repartition("place").sortWithinPartitions("place")
               .mapInPandas(average_changes, "place long, change binary").toPandas())
    model = LogBilinear(frequencies.value)
    if len(changes):
        model.table[changes["place"]] += np.frombuffer(b"".join(changes["change"]), np.float32).reshape(len(changes), -1)
    return model


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words, without regard to the case of A-Z, and one end.
    ``base_score`` is the log10 probability under add-one unigram counts of all
    training documents; ``score`` is that of the log-bilinear model, which
    shares out the probability of rare words by their counts. It knows more
    words by name the more tokens train it, up to ``MOST_WORDS``. Six in seven
    documents train. Null texts are empty and score their end only; rows that
    repeat are scored alike; without training documents every token is unseen.
    An empty table gives no rows; other columns are ignored.

    Frequent words are known to all tasks. The others are looked up with a join
    per document and word, so the counts may outgrow any machine.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out(id_col).alias("held_out"))
    training = rows.where(~F.col("held_out")).select("text")
    counts = cut_lineage(token_counts(training), "token-counts")
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    named_size = named_words(n)
    least = min(max(1, int(n * HEAD_SHARE)), least_count(counts, named_size + 1))
    head = counts.where(F.col("n") >= least).toPandas()
    known = Words(head["token"].to_numpy(np.int64), head["n"].to_numpy(np.int64), named_size)
    words = spark.sparkContext.broadcast(known)
    named = np.bincount(known.numbers, weights=known.counts, minlength=known.size)
    rare_tokens, rare_kinds = n - named[1:].sum(), distinct - int((known.numbers > 0).sum())
    named[RARE] = rare_tokens
    frequencies = spark.sparkContext.broadcast((named + 1) / (named + 1).sum())
    trained = spark.sparkContext.broadcast(_train(training, words, frequencies))

    def score(batches):
        for batch in batches:
            parts = []
            for run in chunks(batch["text"]):
                tokens, sizes = text_tokens(run)
                numbers, seen = words.value.look_up(tokens)
                log_p = trained.value.log_probabilities(_contexts(numbers, sizes), numbers)
                logs, starts = np.log10(seen + 1.0), np.cumsum(sizes) - sizes
                tail = [t[s == 0].view(np.int64) for t, s in zip(np.split(tokens, starts[1:]), np.split(seen, starts[1:]))]
                parts.append(pd.DataFrame({
                    "n_tokens": sizes, "n_head": np.add.reduceat((seen > 0).astype(np.int64), starts),
                    "n_rare": np.add.reduceat((numbers == RARE).astype(np.int64), starts),
                    "head_logs": np.add.reduceat(logs, starts),
                    "rare_logs": np.add.reduceat(np.where(numbers == RARE, logs, 0.0), starts),
                    "model": np.add.reduceat(log_p, starts) / np.log(10), "tail": tail}))
            if parts:
                yield pd.concat(parts, ignore_index=True).assign(id=batch["id"].array, held_out=batch["held_out"].array)

    id_type = rows.schema["id"].dataType.simpleString()
    scored = cut_lineage(rows.mapInPandas(
        score, f"id {id_type}, held_out boolean, n_tokens long, n_head long, n_rare long, head_logs double, "
        "rare_logs double, model double, tail array<long>").withColumn("row", F.monotonically_increasing_id()), "scored")
    tail = (scored.select("row", F.explode("tail").alias("token")).join(counts, "token")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("tail_logs"), F.count(F.lit(1)).alias("n_tail")))
    tail_logs = F.coalesce("tail_logs", F.lit(0.0))
    return scored.drop("tail").join(tail, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_head") + F.coalesce("n_tail", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("head_logs") + tail_logs - F.col("n_tokens") * float(np.log10(n + distinct + 1))).alias("base_score"),
        (F.col("model") + F.col("rare_logs") + tail_logs
         - F.col("n_rare") * float(np.log10(rare_tokens + rare_kinds + 1))).alias("score"))
