"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is tagged toxic or clean.  Its features say how much more often the word, and its first 4, 5
and 6 bytes, occur in labelled toxic documents than in clean ones; words that carry none are all alike.
Tokens are labelled for training from the document labels: in a toxic document, words with strong
features are toxic.  Forward-backward marginals give the toxic words, their spans and the document score.

Between two words with features the chain repeats one fixed step, so powers of that step replace it and
the marginals of a whole text, however long, cost only as many steps as it has such words.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.words import ALPHANUMERIC, Words, folded_ranges_hash, split_words, text_slices
from fleetlog.session import materialize
from fleetlog.sources.tables import read_table

#: Labelled documents of either kind that the model is fitted on, on average, and its features at most.
TRAINING_DOCUMENTS = 5000
MOST_FEATURES = 50_000
THRESHOLD = 0.7

PREFIXES = (4, 5, 6)
CONTEXT = 4  # clean words kept on either side of a featured word in training sequences


class Lexicon(NamedTuple):
    """Log-odds of features by hash, ascending, and a bitmap that rules out most words at once."""

    hashes: np.ndarray
    odds: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, odds: np.ndarray) -> Lexicon:
        order = np.argsort(hashes)
        seen = np.zeros(1 << 20, bool)
        seen[hashes >> np.uint64(44)] = True
        return cls(hashes[order], odds[order], seen)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(hashes))
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            out[maybe] = np.where(self.hashes[at] == hashes[maybe], self.odds[at], 0)
        return out


def word_features(data: np.ndarray, words: Words) -> list[np.ndarray]:
    """Hashes of each word and of its first bytes; a shorter word has no such prefix (0)."""
    size = words.end - words.start
    prefixes = folded_ranges_hash(data, words.start, [np.minimum(words.start + k, words.end) for k in PREFIXES])
    return [words.hash, *(np.where(size >= k, p + np.uint64(k), np.uint64(0)) for k, p in zip(PREFIXES, prefixes, strict=True))]


class Model(NamedTuple):
    """Weights of the features and the clean/toxic bias, transition scores, and the document calibration."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    calibration: np.ndarray


def count_features(labelled: DataFrame) -> DataFrame:
    """For every feature hash, how many toxic and clean documents have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for lo, hi, data, offsets in text_slices(batch.column(0)):
                words = split_words(data, offsets, ALPHANUMERIC)
                text = words.text_of_word()
                keys = np.concatenate(word_features(data, words))
                order = np.lexsort((np.tile(text, len(keys) // max(1, len(text))), keys))
                keys, texts = keys[order], np.tile(text, 1 + len(PREFIXES))[order]
                once = np.ones(len(keys), bool)
                once[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
                keys, marks = keys[once], toxic[lo:hi][texts[once]]
                found, at = np.unique(keys, return_index=True)
                if len(found):
                    n_toxic = np.add.reduceat(marks.astype(np.int64), at)
                    n = np.diff(np.append(at, len(keys)))
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n_toxic), pa.array(n - n_toxic)],
                                                     ["feature", "toxic", "clean"])

    return (labelled.mapInArrow(count, "feature long, toxic long, clean long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


class Found(NamedTuple):
    """Featured words of some texts: their place and features; text i has those of first[i] to first[i + 1]."""

    word: np.ndarray  # place in the text, from 0
    start: np.ndarray  # bytes in the text
    end: np.ndarray
    odds: np.ndarray
    first: np.ndarray
    n_words: np.ndarray


def featured_words(data: np.ndarray, offsets: np.ndarray, lexicon: Lexicon) -> Found:
    words = split_words(data, offsets, ALPHANUMERIC)
    odds = np.stack([lexicon.look_up(h) for h in word_features(data, words)], axis=1)
    at = np.flatnonzero(odds.any(axis=1))
    text = np.searchsorted(words.first, at, "right") - 1
    return Found(at - words.first[text], words.start[at] - offsets[text], words.end[at] - offsets[text], odds[at],
                 np.searchsorted(at, words.first), np.diff(words.first))


def fit_chain(odds: np.ndarray, tags: np.ndarray, steps: int = 250, rate: float = 0.1) -> tuple[np.ndarray, float, np.ndarray]:
    """Maximises the likelihood of the tags of equally long sequences (sequence, place, feature)."""
    n, length, k = odds.shape
    weights, bias, transitions = np.full(k, 0.3), -3.0, np.zeros((2, 2))
    pairs = np.stack([tags[:, :-1] * 2 + tags[:, 1:] == p for p in range(4)]).sum(axis=(1, 2)).reshape(2, 2)
    speed = [np.zeros(k), 0.0, np.zeros((2, 2))]
    for _ in range(steps):
        emit = np.stack([np.ones((n, length)), np.exp(np.clip(odds @ weights + bias, -30, 30))], axis=2)
        move = np.exp(transitions)
        forward, backward = np.empty((n, length, 2)), np.ones((n, length, 2))
        forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            forward[:, t] = (forward[:, t - 1] @ move) * emit[:, t]
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            backward[:, t] = (emit[:, t + 1] * backward[:, t + 1]) @ move.T
            backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
        toxic = forward * backward
        toxic = toxic[:, :, 1] / toxic.sum(axis=2)
        joint = forward[:, :-1, :, None] * move * (emit * backward)[:, 1:, None, :]
        expected = (joint / joint.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
        error = tags - toxic
        slopes = [np.einsum("nt,ntk->k", error, odds) / n - 0.01 * weights, error.sum() / n - 0.01 * bias,
                  (pairs - expected) / n - 0.01 * transitions]
        speed = [0.8 * s + rate * g for s, g in zip(speed, slopes, strict=True)]
        weights, bias, transitions = weights + speed[0], float(bias + speed[1]), transitions + speed[2]
    return weights, bias, transitions


def repeated_steps(step: np.ndarray, times: np.ndarray) -> np.ndarray:
    """``step`` to the power of each number, up to a factor, by repeated squaring."""
    out = np.tile(np.eye(len(step)), (len(times), 1, 1))
    while times.any():
        odd = times & 1 == 1
        out[odd] = out[odd] @ step
        out[odd] /= out[odd].sum(axis=(1, 2), keepdims=True)
        step = step @ step
        step, times = step / step.sum(), times >> 1
    return out


def marginals(found: Found, model: Model) -> np.ndarray:
    """Chance of the toxic tag for every featured word, by forward-backward over the whole text."""
    toxic = np.exp(np.clip(found.odds @ model.weights + model.bias, -30, 30))
    move, clean = np.exp(model.transitions), np.diag([1.0, np.exp(model.bias)])
    through = move @ clean  # one word without features
    counts = np.diff(found.first)
    forward, backward = np.ones((len(toxic), 2)), np.ones((len(toxic), 2))
    by_count = np.argsort(-counts, kind="stable")
    more = -np.sort(-counts)
    for k in range(int(counts.max(initial=0))):  # k-th featured word of all texts that have so many
        texts = by_count[: np.searchsorted(-more, -k)]
        at = found.first[texts] + k
        gap = found.word[at] - (found.word[at - 1] + 1 if k else 0)
        before = forward[at - 1] if k else np.tile([1.0, np.exp(model.bias)], (len(at), 1))
        if k:
            state = np.einsum("ni,nij->nj", before, repeated_steps(through, gap)) @ move
        else:  # the text's first word has no step before it
            later = np.einsum("ni,nij->nj", before, repeated_steps(through, np.maximum(gap - 1, 0))) @ move
            state = np.where((gap > 0)[:, None], later, 1.0)
        state = state * np.stack([np.ones(len(at)), toxic[at]], axis=1)
        forward[at] = state / state.sum(axis=1, keepdims=True)
        last = found.first[texts + 1] - 1 - k  # and the k-th from the end
        follow = last + 1 if k else last
        gap = (found.word[follow] if k else found.n_words[texts]) - found.word[last] - 1
        if k:
            state = backward[follow] * np.stack([np.ones(len(at)), toxic[follow]], axis=1) @ move.T
        else:
            state = np.ones((len(at), 2))
        state = np.einsum("nij,nj->ni", repeated_steps(through, gap), state)
        backward[last] = state / state.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


def document_evidence(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: 1, the log-odds of its most toxic word, and the log of 1 plus the expected toxic words."""
    some = np.flatnonzero(np.diff(first))
    most, total = np.full(len(first) - 1, 1e-6), np.zeros(len(first) - 1)
    if len(some):
        most[some] = np.clip(np.maximum.reduceat(chance, first[some]), 1e-6, 1 - 1e-6)
        total[some] = np.add.reduceat(chance, first[some])
    return np.stack([np.ones(len(most)), np.log(most / (1 - most)), np.log1p(total)], axis=1)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic",
          documents: int = TRAINING_DOCUMENTS) -> Model | None:
    """Fits features, chain and calibration on about ``documents`` toxic and as many clean labelled documents.

    The sample is drawn from the labels, so texts of other documents never leave their partition.  Rows
    without text or label count for nothing, and a document labelled both ways is toxic; the model needs
    documents of both labels.
    """
    labels = (labels.select(F.col(id_col).alias("id"), (F.col(toxic_col) == 1).alias("toxic")).dropna()
              .groupBy("id").agg(F.max("toxic").alias("toxic")))
    counts = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    rate = F.when(F.col("toxic"), documents / counts[True]).otherwise(documents / counts[False])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    sample = materialize(texts.join(F.broadcast(labels.where(chance < rate)), "id").select("text", "toxic"), "toxicity-sample")
    n_toxic, n_clean = (sample.where(F.col("toxic") == x).count() for x in (True, False))
    if not n_toxic or not n_clean:
        return None
    ratio = F.log((F.col("toxic") + 0.2) / (n_toxic + 1) / ((F.col("clean") + 0.2) / (n_clean + 1)))
    top = (count_features(sample).where((F.col("feature") > 8) | (F.col("feature") < 0)).where(F.col("toxic") >= 3)
           .withColumn("odds", ratio).where(F.col("odds") > 1.5).orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "feature")
           .limit(MOST_FEATURES).toPandas())
    lexicon = Lexicon.of(top["feature"].to_numpy(np.int64).view(np.uint64), top["odds"].to_numpy(float))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(0)):
                found = featured_words(data, offsets, lexicon)
                cut = [slice(a, b) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(lo, hi - lo), pa.array(found.n_words, pa.int64()),
                     pa.array([found.word[c] for c in cut], pa.list_(pa.int64())),
                     pa.array([found.odds[c].ravel() for c in cut], pa.list_(pa.float64()))],
                    ["toxic", "n_words", "word", "odds"])

    rows = sample.mapInArrow(featured, "toxic boolean, n_words long, word array<long>, odds array<double>").collect()
    k = 1 + len(PREFIXES)
    first = np.cumsum([0, *(len(r.word) for r in rows)])
    word = np.array([w for r in rows for w in r.word], np.int64)
    odds = np.array([o for r in rows for o in r.odds], float).reshape(-1, k)
    found = Found(word, word, word, odds, first, np.array([r.n_words for r in rows]))
    toxic = np.array([r.toxic for r in rows])
    of_text = np.repeat(np.arange(len(rows)), np.diff(first))
    if not len(word):
        return None
    # Sequences of CONTEXT words on either side of a featured word, with the other featured words in reach.
    picked = np.random.default_rng(5).permutation(len(word))[:20_000]
    inputs, tags = np.zeros((len(picked), 2 * CONTEXT + 1, k)), np.zeros((len(picked), 2 * CONTEXT + 1))
    strong = toxic[of_text] & (odds.max(axis=1) > 3)
    for shift in range(-CONTEXT, CONTEXT + 1):
        near = np.clip(picked + shift, 0, len(word) - 1)
        place = word[near] - word[picked] + CONTEXT
        ok = (of_text[near] == of_text[picked]) & (place >= 0) & (place <= 2 * CONTEXT)
        inputs[np.flatnonzero(ok), place[ok]] = odds[near[ok]]
        tags[np.flatnonzero(ok), place[ok]] = strong[near[ok]]
    model = Model(lexicon, *fit_chain(inputs, tags.astype(np.int64)), np.zeros(3))
    evidence, fit = document_evidence(marginals(found, model), first), np.array([-1.0, 0.5, 0.5])
    for _ in range(25):  # logistic regression by Newton's method
        p = 1 / (1 + np.exp(-np.clip(evidence @ fit, -30, 30)))
        curve = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(3)
        fit = fit + np.linalg.solve(curve, evidence.T @ (toxic - p) - 0.1 * fit)
    return model._replace(calibration=fit)


def score_toxicity(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every whole text: ``id_col``, ``score`` and ``spans`` (byte ranges of toxic words).

    Null and empty texts are scored as texts without toxic words; without a model all score 0.
    Repeated rows are scored one by one; other columns are ignored.
    """
    schema = f"{id_col} long, score double, spans array<array<long>>"
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    if model is None:
        return texts.select(id_col, F.lit(0.0).alias("score"), F.array().cast("array<array<long>>").alias("spans"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                found = featured_words(data, offsets, shared.value.lexicon)
                chance = marginals(found, shared.value)
                scores = 1 / (1 + np.exp(-np.clip(document_evidence(chance, found.first) @ shared.value.calibration, -30, 30)))
                spans = [[[int(found.start[k]), int(found.end[k])] for k in range(a, b) if chance[k] >= 0.5]
                         for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(scores), pa.array(spans, pa.list_(pa.list_(pa.int64())))],
                    [id_col, "score", "spans"])

    return texts.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, root, "labels").where(~held_out)
    model = train(docs, labels)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
