"""Toxicity scores from class-conditional Kneser-Ney models over the letters of words.

Two models, one of toxic and one of ordinary text, predict each letter of a word
from those before it. Long contexts are counted per class. Below them, both back
off to the same model, counted over the whole corpus: a letter's probability
after a short context grows with the number of different expressions that it
completes, not with how often they occur. An expression that neither class has
shown thus speaks for neither of them, while an inflected form of a toxic stem
is still recognised.

A document is compared in two ways: by the difference of its log-likelihoods
per letter, and by a mixture that expects a toxic document to hold a few toxic
words between ordinary ones. A logistic fit on labelled documents that the
models did not see turns both into a score from 0 to 1.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from honeyflow.llm.prefix_trie import scatter
from honeyflow.llm.text import remainder
from honeyflow.session import materialize
from honeyflow.sources.tables import read_table

ORDER = 8  # letters in the longest n-gram
SHARED = 2  # n-grams up to this length are counted over all text, longer ones per class
DISCOUNT = 0.8  # of each count in the shared model
CLASS_DISCOUNT = 1.2  # of each count of a class, so that what was seen once leaves all to shorter contexts
TOXIC_WORDS = 0.003  # expected share of toxic words in a toxic document
MAX_LABELLED = 4_000  # labelled documents of each class that the models are fitted on
HELD = 120_000  # distinct words that a task holds at a time
TOGETHER = 200  # documents whose new words are weighed together

_LETTERS = re.compile(r"[^\W\d_]+")
_ASCII = {i: chr(i).lower() if chr(i).isalpha() else " " for i in range(128)}
_START, _END = "\x01", "\x02"
_GRAMS = "size int, gram long, context long, suffix long, first boolean, ordinary long, toxic long, every long"


def lower_words(text: str | None) -> list[str]:
    """The runs of letters in ``text``, lower-cased."""
    text = text or ""
    return text.translate(_ASCII).split() if text.isascii() else _LETTERS.findall(text.lower())  # the same for ASCII, and faster


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``keys``, a place of each, and which of them each key is: ``np.unique`` without its sort."""
    coded = pa.array(keys.view(np.int64)).dictionary_encode()
    distinct, where = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    one = np.empty(len(distinct), np.int64)
    one[where] = np.arange(len(where))
    return distinct, one, where


def grams(words: list[str], longest: int = ORDER) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the ``k`` symbols up to each place of all ``words``, for ``k`` from 0 to ``longest``, and the places' numbers.

    A word begins with a start symbol, number 0, and ends with an end symbol. A
    hash holds only if the place's number is at least ``k - 1``. The hash of an
    n-gram's context is that of ``k - 1`` at the place before.
    """
    codes = np.frombuffer("".join(f"{_START}{w}{_END}" for w in words).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    starts = np.flatnonzero(codes == 1)
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    out = [np.zeros(len(codes), np.uint64)]
    for _ in range(longest):
        out.append(scatter(np.concatenate([out[-1][:1], out[-1][:-1]]) + codes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)))
    return out, place


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of all words with how often each class has them; the longer ones only of labelled documents."""
    held = (Counter(), Counter(), Counter())

    def flush() -> Iterator[pa.RecordBatch]:
        words, labelled = [w for own in held for w in own], len(held[0]) + len(held[1])  # a word may come once for each kind
        times = np.zeros((len(words), 3), np.int64)
        times[np.arange(len(words)), np.repeat(range(3), list(map(len, held)))] = [n for own in held for n in own.values()]
        for own in held:
            own.clear()
        yield from tables(words, times, range(1, SHARED + 2))
        yield from tables(words[:labelled], times[:labelled], range(SHARED + 2, ORDER + 1))

    def tables(words: list[str], times: np.ndarray, sizes: range) -> Iterator[pa.RecordBatch]:
        if not words:
            return
        hashes, place = grams(words, sizes[-1])
        of_word = np.cumsum(place == 0) - 1
        for k in sizes:
            at = np.flatnonzero(place >= max(k - 1, 1))
            distinct, one, where = _distinct(hashes[k][at])
            sums = [np.bincount(where, times[of_word[at], kind], len(distinct)).astype(np.int64) for kind in range(3)]
            one = at[one]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(one), k, np.int32)), *[pa.array(x.view(np.int64)) for x in (distinct, hashes[k - 1][one - 1], hashes[k - 1][one])],
                 pa.array(place[one] == k - 1), pa.array(sums[0]), pa.array(sums[1]), pa.array(sum(sums))],
                ["size", "gram", "context", "suffix", "first", "ordinary", "toxic", "every"])

    for batch in batches:
        for kind, text in zip(batch.column("toxic").to_pylist(), batch.column("text"), strict=True):
            held[2 if kind is None else kind].update(lower_words(text.as_py()))
            if len(held[0]) + len(held[1]) + len(held[2]) > HELD:
                yield from flush()
    yield from flush()


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` is in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def kneser_ney(n: np.ndarray, context: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interpolated probabilities of n-grams seen ``n`` times, and what their contexts leave for the ``lower`` ones."""
    _, where = np.unique(context, return_inverse=True)
    total, taken = np.bincount(where, n)[where], np.bincount(where, np.minimum(n, CLASS_DISCOUNT))[where]
    rest = np.where(total > 0, taken / np.maximum(total, 1), 1.0)
    return np.where(total > 0, np.maximum(n - CLASS_DISCOUNT, 0) / np.maximum(total, 1), 0.0) + rest * lower, rest


class Ratios:
    """How much likelier each letter of a word is in toxic than in ordinary text, as logarithms."""

    def __init__(self, shared: dict[str, np.ndarray], own: dict[int, dict[str, np.ndarray]]):
        """``shared`` has ``gram`` and ``p`` of the longest n-grams counted over all text; ``own`` the class counts of longer ones, by size."""
        self.tables = {}
        order = np.argsort(shared["gram"])
        below, p = shared["gram"][order], [shared["p"][order]] * 2
        for k in range(SHARED + 1, ORDER + 1):
            t = own[k]
            order = np.argsort(t["gram"])
            t = {name: values[order] for name, values in t.items()}
            suffix = _find(below, t["suffix"])
            found, rest = [], []
            for side, name in enumerate(("toxic", "ordinary")):
                n = t[name]
                if k < ORDER:  # different letters before it, unless it begins a word
                    longer = own[k + 1]
                    before = np.bincount(_find(t["gram"], longer["suffix"][longer[name] > 0]) + 1, minlength=len(n) + 1)[1:]
                    n = np.where(t["first"], n, before)
                lower = np.where(suffix >= 0, p[side][suffix] if len(below) else 0, 1e-9)
                one, left = kneser_ney(n, t["context"], lower)
                found.append(one)
                rest.append(left)
            contexts, one = np.unique(t["context"], return_index=True)
            self.tables[k] = (t["gram"], np.log(found[0] / found[1]), contexts, np.log(rest[0] / rest[1])[one])
            below, p = t["gram"], found

    def words(self, words: list[str]) -> np.ndarray:
        """The sum over each word's letters."""
        hashes, place = grams(words)
        each, todo = np.zeros(len(place)), np.flatnonzero(place > 0)
        for k in range(ORDER, SHARED, -1):
            keys, ratio, contexts, rest = self.tables[k]
            long = place[todo] >= k - 1
            own = todo[long]
            at = _find(keys, hashes[k][own].view(np.int64))
            each[own[at >= 0]] += ratio[at[at >= 0]]
            missing = own[at < 0]
            before = _find(contexts, hashes[k - 1][missing - 1].view(np.int64))
            each[missing[before >= 0]] += rest[before[before >= 0]]
            todo = np.concatenate([todo[~long], missing])
        return np.add.reduceat(each, np.flatnonzero(place == 0)) if len(each) else each


def _fit(counted: DataFrame) -> Ratios | None:
    """The models from the corpus' n-gram counts. Only n-grams of labelled documents, a bounded number, reach the driver."""
    counted = counted.groupBy("size", "gram").agg(*[F.first(c).alias(c) for c in ("context", "suffix", "first")],
                                                  *[F.sum(c).alias(c) for c in ("ordinary", "toxic", "every")])
    counted = materialize(counted, "letter-counts", "zstd")
    completed = counted.where(F.col("size") <= SHARED + 1).groupBy((F.col("size") - 1).alias("size"), F.col("suffix").alias("gram")).agg(F.count(F.lit(1)).alias("before"))
    n = F.when(F.col("first"), F.col("every")).otherwise(F.coalesce("before", F.lit(0)))
    short = counted.where(F.col("size") <= SHARED).join(completed, ["size", "gram"], "left").withColumn("n", n)
    contexts = short.groupBy("size", "context").agg(F.sum("n").alias("total"), F.count_if(F.col("n") > 0).alias("kinds"))
    known = (F.col("ordinary") + F.col("toxic")) > 0
    short = short.where(known).join(contexts, ["size", "context"]).toArrow()
    short = {name: short.column(name).to_numpy() for name in ("size", "gram", "suffix", "n", "total", "kinds")}
    long = counted.where((F.col("size") > SHARED) & known).drop("every").toArrow()
    long = {name: long.column(name).to_numpy() for name in long.column_names}
    if not (long.get("toxic", np.zeros(0)).any() and long["ordinary"].any()):
        return None
    grams_below, p = np.zeros(1, np.int64), np.full(1, 1e-4)  # any symbol at all
    for k in range(1, SHARED + 1):
        t = {name: values[short["size"] == k] for name, values in short.items()}
        order = np.argsort(t["gram"])
        t = {name: values[order] for name, values in t.items()}
        at = _find(grams_below, t["suffix"])
        total = np.maximum(t["total"], 1)
        p = np.maximum(t["n"] - DISCOUNT, 0) / total + DISCOUNT * t["kinds"] / total * np.where(at >= 0, p[at], 1e-9)
        grams_below = t["gram"]
    own = {k: {name: values[long["size"] == k] for name, values in long.items()} for k in range(SHARED + 1, ORDER + 1)}
    del long  # as large as its parts
    return Ratios({"gram": grams_below, "p": p}, own)


def _labelled(labels: DataFrame, folds: list[int]) -> DataFrame:
    """A bounded sample of the labelled documents of these fifths, of each class the first by a fixed hash order."""
    one = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    own = one.where(remainder(F.col("doc_id"), 5).isin(folds))
    first = [own.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED) for kind in (0, 1)]
    return F.broadcast(first[0].unionByName(first[1]))


class Measure:
    """Two measures per text: the log-likelihood ratio per letter, and that of the mixture of words."""

    def __init__(self, ratios: Ratios | None):
        self.ratios, self.known = ratios, {}

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate([np.zeros((0, 2)), *[self._some(texts[at:at + TOGETHER]) for at in range(0, len(texts), TOGETHER)]])

    def _some(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), 2))
        if self.ratios is None:
            return out
        split = [lower_words(text.as_py()) for text in texts]
        if len(self.known) > HELD:
            self.known.clear()
        if new := list(set().union(*split).difference(self.known)):
            self.known.update(zip(new, self.ratios.words(new).tolist(), strict=True))
        for i, words in enumerate(split):
            if words:
                each = np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))
                mixture = np.log1p(TOXIC_WORDS * np.expm1(np.clip(each, -20, 20))).sum()
                out[i] = 20 * each.sum() / (sum(map(len, words)) + 20), np.clip(mixture, -10, 10)
        return out


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and intercept of a lightly regularised logistic regression (Newton steps)."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.diag([0.1] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w = w + step * min(1, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: toxic) and ``predicted`` (1 from 0.5 on).

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0, 1 or null). Labels of documents whose id's CRC-32 is divisible
    by 5 are never used, so they stay good for measuring. Of the rest, one
    quarter sets the score's scale and the others are counted, in all at most
    ``MAX_LABELLED`` documents of each class for each purpose; lower orders are
    counted over every document. Ids, languages and sources are not looked at.

    Null and empty texts get the score of a text without evidence. Without
    toxic or without ordinary labels every text gets that score. Existing
    columns named ``score`` or ``predicted`` are replaced; other columns pass.
    """
    # Broadcast once for both passes: captured by each function, the models would be held in the driver several times.
    ratios = documents.sparkSession.sparkContext.broadcast(_fit(documents.select("doc_id", "text").join(_labelled(labels, [2, 3, 4]), "doc_id", "left").select("text", "toxic")
                  .mapInArrow(_count, _GRAMS)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = Measure(ratios.value)
        for batch in batches:
            x = weigh(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(x[:, 0]), pa.array(x[:, 1])], ["toxic", "a", "b"])

    held = (documents.select("doc_id", "text").join(_labelled(labels, [1]), "doc_id").select("text", "toxic")
            .mapInArrow(measure, "toxic int, a double, b double").toArrow())
    y = held.column("toxic").to_numpy()
    weights = _logistic(np.column_stack([held.column(c).to_numpy() for c in "ab"]), y) if len(y) else np.array([1.0, 1.0, -2.0])

    rest = [c for c in documents.columns if c not in ("score", "predicted")]
    source = documents.select(*[F.col(f"`{c}`") for c in rest])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = Measure(ratios.value)
        for batch in batches:
            x = weigh(batch.column("text"))
            p = 1 / (1 + np.exp(-np.clip(x @ weights[:2] + weights[2], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), pa.array((p >= 0.5).astype(np.int32))], [*rest, "score", "predicted"])

    schema = source.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    for field in schema:
        field.nullable = True
    return source.mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` marks those whose labels were never used."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, read_table(spark, root, "labels"))
    return scored.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")
