"""Toxic documents, by a small convolutional text classifier trained here with numpy.

A word's vector is the sum of two hashed embeddings, one of the word and one
of its first letters, so that unseen endings of a known word still count.
Filters one to three words wide slide over the text; the strongest response of
each filter goes into a logistic layer. Only the text decides the score. Which
score is too high is calibrated for each language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.words import LOWER, PUNCTUATION, find_words, mixed, slices
from cinelake.session import ship_package

SLOTS = 1 << 18
DIMS = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
PREFIX_BYTES = 5
PAD = max(WIDTHS) - 1
DEFAULT_THRESHOLD = 0.7
#: Thresholds to choose from.
STEPS = np.round(np.arange(0.3, 0.96, 0.05), 2)


@dataclass
class Model:
    """vectors: by slot; slot 0 is zero and stands for padding. filters: a matrix for each width and place in it."""

    vectors: np.ndarray
    filters: list[list[np.ndarray]]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)


def slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each word and of its first letters, with padding behind each text; where each text begins."""
    words = find_words(texts, PUNCTUATION, LOWER)
    prefix = np.zeros(len(words.start), np.uint64)
    for k in range(PREFIX_BYTES):
        at = words.start + k
        byte = np.where(at < words.end, words.text[np.minimum(at, len(words.text) - 1)].astype(np.uint64) + np.uint64(1), np.uint64(0)) if len(at) else prefix
        prefix = prefix * np.uint64(257) + byte
    out = np.zeros((len(words.start) + PAD * len(texts), 2), np.int32)
    at = np.arange(len(words.start)) + PAD * words.row
    for column, hashes in enumerate((words.hash, mixed(prefix))):
        out[at, column] = hashes % np.uint64(SLOTS - 1) + np.uint64(1)
    counts = np.bincount(words.row, minlength=len(texts)) + PAD
    return out, np.cumsum(counts) - counts


def responses(model: Model, ids: np.ndarray) -> np.ndarray:
    """Each filter's response at each word; none at padding."""
    vectors = model.vectors[ids[:, 0]] + model.vectors[ids[:, 1]]
    out = np.empty((len(ids), len(WIDTHS) * FILTERS), np.float32)
    for k, places in enumerate(model.filters):
        total = vectors @ places[0]
        for shift, matrix in enumerate(places[1:], 1):
            total[:-shift] += vectors[shift:] @ matrix
        out[:, k * FILTERS : (k + 1) * FILTERS] = total
    out += model.bias
    out[ids[:, 0] == 0] = 0
    return out


def score(model: Model, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Probability of being toxic, for each text."""
    if not len(begins):
        return np.zeros(0)
    pooled = np.maximum(np.maximum.reduceat(responses(model, ids), begins), 0)
    return 1 / (1 + np.exp(-np.clip(pooled.astype(float) @ model.weights + model.offset, -30, 30)))


def train(texts: list[np.ndarray], toxic: np.ndarray, steps_at_least: int = 1500, batch: int = 32, seed: int = 7) -> Model:
    """Fit a model to texts given by their slots. Slots seen in fewer than three texts keep a zero vector."""
    rng = np.random.default_rng(seed)
    epochs = max(12, steps_at_least * batch // max(1, len(texts)))
    seen = np.zeros(SLOTS, np.int32)
    for ids in texts:
        seen[np.unique(ids)] += 1
    usable = seen >= 3
    usable[0] = False
    vectors = np.where(usable[:, None], rng.normal(0, 0.1, (SLOTS, DIMS)), 0).astype(np.float32)
    filters = [[rng.normal(0, 0.3, (DIMS, FILTERS)).astype(np.float32) for _ in range(width)] for width in WIDTHS]
    size = len(WIDTHS) * FILTERS
    model = Model(vectors, filters, np.zeros(size, np.float32), rng.uniform(0.2, 0.6, size) * np.resize([1, 1, 1, -1], size), 0.0)
    if not len(texts) or toxic.min() == toxic.max():
        rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
        model.weights[:], model.offset = 0, float(np.log(rate / (1 - rate)))
        return model
    steps: dict = {}

    def step(name, value, slope, rate, rows=slice(None)):
        """Adagrad."""
        past = steps.setdefault(name, np.full(value.shape, 1e-3, np.float32))
        past[rows] += slope**2
        value[rows] -= rate * slope / np.sqrt(past[rows])

    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    offset = np.zeros(1)
    for epoch in range(epochs):
        rate = 0.05 * (1 - epoch / epochs) + 0.005
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            ids = np.concatenate([texts[i] for i in chosen])
            ends = np.cumsum([len(texts[i]) for i in chosen])
            found = responses(model, ids)
            best = np.array([found[a:b].argmax(0) + a for a, b in zip(np.append(0, ends[:-1]), ends)])
            pooled = np.maximum(found[best, np.arange(size)], 0)
            chance = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + offset[0], -30, 30)))
            error = (chance - toxic[chosen]) * balance[chosen] / len(chosen)
            back = (error[:, None] * model.weights * (pooled > 0)).astype(np.float32)
            step("weights", model.weights, pooled.T @ error + 1e-4 * model.weights, rate)
            step("offset", offset, np.array([error.sum()]), rate)
            step("bias", model.bias, back.sum(0), rate)
            touched, slopes = [], []
            for k, places in enumerate(model.filters):
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for shift, matrix in enumerate(places):
                    where = np.minimum(best[:, k * FILTERS : (k + 1) * FILTERS] + shift, len(ids) - 1)
                    inputs = model.vectors[ids[where, 0]] + model.vectors[ids[where, 1]]
                    slope = part[:, :, None] * matrix.T[None]
                    step((k, shift), matrix, np.einsum("tfd,tf->df", inputs, part) + 1e-4 * matrix, rate)
                    for column in (0, 1):
                        touched.append(ids[where, column].ravel())
                        slopes.append(slope.reshape(-1, DIMS))
            rows, back_to = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(rows), DIMS), np.float32)
            np.add.at(total, back_to, np.concatenate(slopes))
            step("vectors", model.vectors, total * usable[rows, None], rate, rows)
    model.offset = float(offset[0])
    return model


def calibrate(counts: Iterable[tuple[str, int, bool, int, int]]) -> dict[str, float]:
    """For each language the threshold that judges fewest documents wrongly, where leaving the default by 0.25 must save one.

    counts: language, label, whether the model was fitted to these documents,
    how many of STEPS their score reaches, and their number. Fitted ones only
    tell how common a label is: the others are weighted to be as common.
    """
    every, fresh = np.zeros(2), np.zeros(2)
    found: dict[str, np.ndarray] = {}
    for lang, label, fitted, reached, n in counts:
        every[label] += n
        if not fitted:
            fresh[label] += n
            found.setdefault(lang, np.zeros((2, len(STEPS) + 1)))[label, reached] += n
    weights = every / np.maximum(fresh, 1) * fresh.sum() / max(1, every.sum())
    thresholds = {}
    for lang, (clean, toxic) in found.items():
        wrong = weights[0] * (clean.sum() - np.cumsum(clean)[:-1]) + weights[1] * np.cumsum(toxic)[:-1]
        thresholds[lang] = float(STEPS[np.argmin(wrong + 4 * np.abs(STEPS - DEFAULT_THRESHOLD))])
    return thresholds


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> Model:
    """Train on labelled documents and calibrate a threshold for each language.

    labels: doc_id and toxic (0 or 1; null rows are skipped). At most
    ``max_rows`` of them are sampled, chosen by a hash of doc_id, half of them
    toxic where there are enough, and the model is fitted to four fifths of
    these. All other labelled documents calibrate. Without labels of both kinds
    every text gets the same score.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("labelled_id"), F.col("toxic").cast("int").alias("label"))
    order = F.xxhash64(F.lit("sample"), "labelled_id")
    sample = known.where("label = 1").orderBy(order).limit(max_rows // 2).union(known.where("label = 0").orderBy(order).limit(max_rows // 2))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                ids, begins = slots(part["text"])
                packed = pa.array([x.tobytes() for x in np.split(ids, begins[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], packed], ["doc_id", "label", "ids"])

    documents = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    rows = documents.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "label", "text")
    table = rows.mapInArrow(scan, "doc_id long, label int, ids binary").toArrow().sort_by("doc_id")
    texts = [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, 2) for x in table["ids"]]
    toxic = table["label"].to_numpy().astype(int)
    held = np.arange(len(texts)) % 5 == 4
    model = train([x for x, h in zip(texts, held) if not h], toxic[~held])
    fitted = docs.sparkSession.createDataFrame([(x,) for x in set(table["doc_id"].filter(pa.array(~held)).to_pylist())], "fitted_id long")
    # Scores are joined, not texts, which would have to be shuffled.
    scored = classify(documents, model, drop=("text",))
    reached = sum((F.col("score") >= float(t)).cast("int") for t in STEPS)
    scored = scored.select("doc_id", "lang", reached.alias("reached")).join(known, F.col("doc_id") == F.col("labelled_id"))
    scored = scored.join(F.broadcast(fitted), F.col("doc_id") == F.col("fitted_id"), "left")
    counts = scored.groupBy("lang", "label", F.col("fitted_id").isNotNull().alias("fitted"), "reached").count()
    model.thresholds = calibrate(map(tuple, counts.collect()))
    return model


def classify(docs: DataFrame, model: Model, drop: tuple[str, ...] = (), keep_toxic: bool = True) -> DataFrame:
    """All columns of ``docs`` but those in ``drop``, with score, threshold and toxic (score at or over the threshold).

    threshold is that of the row's language, or 0.7 where the labels had none
    in it; without a column lang it is 0.7. Empty and null texts are scored
    like any other. Columns of ``docs`` called score, threshold or toxic are
    replaced. keep_toxic=False returns only the other rows.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    made = [T.StructField("score", T.DoubleType()), T.StructField("threshold", T.DoubleType()), T.StructField("toxic", T.BooleanType())]
    docs = docs.drop(*(x.name for x in made))
    kept = [x for x in docs.schema.fields if x.name not in drop]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                scores = score(model, *slots(part["text"]))
                langs = part["lang"].to_pylist() if "lang" in part.schema.names else [None] * len(part)
                limits = np.array([model.thresholds.get(x or "", DEFAULT_THRESHOLD) for x in langs])
                toxic = scores >= limits
                out = pa.RecordBatch.from_arrays(
                    [part[x.name] for x in kept] + [pa.array(x) for x in (scores, limits, toxic)], [x.name for x in (*kept, *made)]
                )
                yield out if keep_toxic else out.filter(pa.array(~toxic))

    return docs.mapInArrow(scan, T.StructType([*kept, *made]))
