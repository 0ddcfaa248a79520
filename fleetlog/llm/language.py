"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes; each filter keeps its
strongest response in the window, and a softmax layer turns those into language probabilities.  The
network is trained in NumPy on windows of labelled texts.  For prediction the filters are folded into
tables indexed by pairs of bytes, so applying them to a whole corpus needs only look-ups and sums.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.words import text_slices
from fleetlog.sources.tables import read_table

UNKNOWN = "und"
#: Bytes per window, for training and prediction.
WINDOW = 256
#: Labelled windows that the network is fitted on, in all and from one document.
TRAINING_WINDOWS = 12_000
WINDOWS_PER_TEXT = 3

#: Below this probability a text counts as being in none of the learned languages.
LEAST_SCORE = 0.4

WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8

#: Input codes: 0 for everything that is no letter, 1-26 for ASCII letters without case, 27-154 for the
#: bytes of other characters.
CODES = np.zeros(256, np.int64)
CODES[0x41:0x5B] = CODES[0x61:0x7B] = np.arange(1, 27)
CODES[0x80:] = np.arange(27, 155)
N_CODES = 155


class ByteConvolution:
    """The network: byte embedding, filters by width, and the softmax layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {
            "embedding": rng.normal(0, 0.5, (N_CODES, EMBEDDING)),
            **{f"filter{w}": rng.normal(0, (w * EMBEDDING) ** -0.5, (w * EMBEDDING, FILTERS)) for w in WIDTHS},
            "bias": np.zeros(FILTERS * len(WIDTHS)),
            "dense": rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))),
            "dense_bias": np.zeros(len(languages)),
        }

    def _gradients(self, codes: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; only each filter's strongest position passes any back."""
        w, n = self.weights, len(codes)
        embedded = w["embedding"][codes]
        best, peaks = [], []
        for width in WIDTHS:
            spans = np.concatenate([embedded[:, k : codes.shape[1] - width + 1 + k] for k in range(width)], axis=2)
            response = spans @ w[f"filter{width}"]
            at = response.argmax(axis=1)
            best.append(at)
            peaks.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
        hidden = np.maximum(np.concatenate(peaks, axis=1) + w["bias"], 0)
        logits = hidden @ w["dense"] + w["dense_bias"]
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(n), target] -= 1
        error /= n
        out = {"dense": hidden.T @ error, "dense_bias": error.sum(axis=0)}
        back = (error @ w["dense"].T) * (hidden > 0)
        out["bias"] = back.sum(axis=0)
        out["embedding"] = np.zeros_like(w["embedding"])
        for k, width in enumerate(WIDTHS):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            seen = codes[np.arange(n)[:, None, None], best[k][:, :, None] + np.arange(width)]  # text, filter, byte
            inputs = w["embedding"][seen].reshape(n, FILTERS, -1)
            out[f"filter{width}"] = np.einsum("nfi,nf->if", inputs, part)
            to_bytes = part[:, :, None] * w[f"filter{width}"].T
            np.add.at(out["embedding"], seen.ravel(), to_bytes.reshape(-1, EMBEDDING))
        return out

    def fit(self, codes: np.ndarray, target: np.ndarray, epochs: int = 5, batch: int = 64, rate: float = 0.01) -> None:
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            for rows in np.array_split(rng.permutation(len(codes)), -(-len(codes) // batch)):
                step += 1
                for k, g in self._gradients(codes[rows], target[rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    speed = rate / (1 + epoch) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                    self.weights[k] -= speed * mean[k] / (np.sqrt(square[k]) + 1e-8)

    def folded(self) -> FoldedNetwork:
        return FoldedNetwork(self)


class FoldedNetwork:
    """The trained network with embedding and filters multiplied out into tables over byte pairs."""

    def __init__(self, network: ByteConvolution):
        w = {k: v.astype(np.float32) for k, v in network.weights.items()}
        self.languages = network.languages
        self.bias, self.dense, self.dense_bias = w["bias"], w["dense"], w["dense_bias"]
        single = {width: [w["embedding"] @ w[f"filter{width}"][k * EMBEDDING : (k + 1) * EMBEDDING]
                          for k in range(width)] for width in WIDTHS}
        self.first = {width: (s[0][:, None] + s[1][None]).reshape(-1, FILTERS) for width, s in single.items()}
        self.rest = {3: single[3][2], 4: (single[4][2][:, None] + single[4][3][None]).reshape(-1, FILTERS)}

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Of every language, for each row of window codes."""
        pairs = codes[:, :-1] * N_CODES + codes[:, 1:]
        peaks = [self.first[2][pairs].max(axis=1),
                 (self.first[3][pairs[:, :-1]] + self.rest[3][codes[:, 2:]]).max(axis=1),
                 (self.first[4][pairs[:, :-2]] + self.rest[4][pairs[:, 2:]]).max(axis=1)]
        logits = np.maximum(np.concatenate(peaks, axis=1) + self.bias, 0) @ self.dense + self.dense_bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language and its probability for whole texts, from all their windows by letters."""
        best, score = np.zeros(len(column), np.int64), np.zeros(len(column))
        for lo, hi, data, offsets in text_slices(column, 1 << 19):
            counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
            ends = np.cumsum(counts)
            begins = ends - counts
            codes = np.zeros(ends[-1] * WINDOW, np.int64)  # each text starts a window; the last is padded
            codes[np.arange(len(data)) + np.repeat(begins * WINDOW - offsets[:-1], np.diff(offsets))] = CODES[data]
            codes = codes.reshape(-1, WINDOW)
            logs = np.concatenate([self.log_probabilities(part) for part in np.array_split(codes, -(-len(codes) // 256))])
            letters = np.maximum((codes > 0).sum(axis=1), 1e-3)[:, None]
            mean = np.add.reduceat(logs * letters, begins) / np.add.reduceat(letters, begins)
            chance = np.exp(mean - mean.max(axis=1, keepdims=True))
            best[lo:hi] = mean.argmax(axis=1)
            score[lo:hi] = 1 / chance.sum(axis=1)
        return best, score


def encode_windows(texts: list[str]) -> np.ndarray:
    """One window of codes per text, from its first bytes."""
    codes = np.zeros((len(texts), WINDOW), np.int64)
    for row, text in enumerate(texts):
        data = np.frombuffer(text.encode()[:WINDOW], np.uint8)
        codes[row, : len(data)] = CODES[data]
    return codes


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          max_windows: int = TRAINING_WINDOWS) -> FoldedNetwork | None:
    """Fits the network on at most about ``max_windows`` windows of the labelled rows, as many per language.

    Windows start anywhere in a text and have mixed lengths, so short texts are learned too.  Rows whose
    text or label is null count for nothing; without any other row there is no network.
    """
    labelled = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(1000).collect()}
    if not counts:
        return None
    each = max_windows / WINDOWS_PER_TEXT / len(counts)
    rates = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, each / n))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    part = F.explode(F.sequence(F.lit(1), F.lit(WINDOWS_PER_TEXT))).alias("part")
    room = F.greatest(F.char_length("text") - WINDOW, F.lit(0)) + 1
    size = F.pmod(F.xxhash64("part", "text"), F.lit(WINDOW - 15)) + 16
    windows = (labelled.where(chance < rates[F.col("lang")]).select("lang", "text", part)
               .select("lang", F.substring("text", (F.pmod(F.xxhash64("text", "part"), room) + 1).cast("int"),
                                           size.cast("int")).alias("window"))
               .limit(2 * max_windows).collect())
    if not windows:
        return None
    windows.sort()
    languages = sorted({w.lang for w in windows})
    network = ByteConvolution(languages)
    network.fit(encode_windows([w.window for w in windows]), np.array([languages.index(w.lang) for w in windows]))
    return network.folded()


def identify_languages(docs: DataFrame, network: FoldedNetwork | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Language and its probability for every whole text: ``id_col``, ``lang_pred``, ``score``.

    Null texts, texts without a letter, and all texts when there is no network get ``und`` with score 0.
    Repeated rows are judged one by one; other columns are ignored.
    """
    schema = f"{id_col} long, lang_pred string, score double"
    texts = docs.select(F.col(id_col).cast("long"), F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)))
    if network is None:
        return texts.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            best, score = shared.value.predict(batch.column(1))
            none = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            best[none], score[none] = -1, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                                             [id_col, "lang_pred", "score"])

    return texts.mapInArrow(predict, schema)


def drop_unidentified(docs: DataFrame, network: FoldedNetwork | None, least_score: float = LEAST_SCORE,
                      text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose text is in one of the learned languages.

    Null texts, texts without a letter and texts that no language fits with ``least_score`` go.  Without a
    network only the first two can be told.
    """
    docs = docs.where(F.col(text_col).rlike(r"\p{L}"))
    if network is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, score = shared.value.predict(batch.column(text_col))
            yield batch.filter(pa.array(score >= least_score))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
