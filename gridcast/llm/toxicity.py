"""Toxicity of texts by a small convolutional network over hashed words.

Each word has a learned vector found by its hash; filters one to three words wide slide over the text, the
largest response of every filter counts, and a logistic layer turns these into a probability. Every labelled
text has a part in the model: four fifths train the network, in Spark tasks that each take steps over their own
texts and then average what they learned; the others set the decision thresholds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored
from gridcast.llm.words import hashed_words

BUCKETS = 1 << 20
WIDTHS = (1, 2, 3)
#: Labelled texts that a task trains on, at least where there are enough.
TASK_TEXTS = 5000
#: Texts that a task holds at a time.
HELD_TEXTS = 20_000
#: Words seen in fewer training texts keep a zero vector.
LEAST_TEXTS = 3
#: Times that the tasks average what they learned.
ROUNDS = 3
#: Steps between 0 and 1 in which scores are counted to choose thresholds.
_SCORE_STEPS = 2000
_FILTERS, _DIMS, _STEPS, _BATCH, _RATE = 8, 8, 1200, 32, 0.05
#: Shapes of the weights beside the word vectors: filters by width, their bias, output weights and offset.
_SHAPES = [*((k, _DIMS, _FILTERS) for k in WIDTHS), (len(WIDTHS), _FILTERS), (len(WIDTHS) * _FILTERS,), (1,)]
_VALUES = [f"v{k}" for k in range(_DIMS)]
_GAPS = np.array([not (b >= 128 or chr(b).isalpha()) for b in range(256)])

Batches = Iterator[pa.RecordBatch]


@dataclass
class ToxicityModel:
    """Vectors by bucket (the last is the padding), filters by width, output weights and thresholds."""

    buckets: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    offset: float
    threshold: float = 0.5
    by_language: dict[str, float] = field(default_factory=dict)

    def scores(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability for each text whose words begin at ``first``; a text without words gets that of no response."""
        pooled = _pooled(self, *_padded(_known(self.buckets, words), first, len(self.buckets)))[0]
        return 1 / (1 + np.exp(-(pooled @ self.out + self.offset)))


def _known(buckets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Index of each word's vector; words without one have that of the padding."""
    if not len(buckets):
        return np.zeros(len(words), int)
    at = np.minimum(np.searchsorted(buckets, words), len(buckets) - 1)
    return np.where(buckets[at] == words, at, len(buckets))


def _padded(ids: np.ndarray, first: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Put as much padding behind each text as the widest filter needs; no window then crosses texts."""
    n, more = np.diff(first), WIDTHS[-1]
    start = first[:-1] + more * np.arange(len(n))
    out = np.full(len(ids) + more * len(n), pad)
    out[np.arange(len(ids)) + more * np.repeat(np.arange(len(n)), n)] = ids
    return out, start


def _pooled(model: ToxicityModel, ids: np.ndarray, start: np.ndarray, where: bool = False) -> tuple[np.ndarray, list]:
    """The largest response of every filter in each text (0 at least), and at which word it lies."""
    given, best, places = model.vectors[ids], [], []
    for weights, bias in zip(model.filters, model.bias, strict=True):
        response = np.tile(bias, (len(ids), 1))
        for k, w in enumerate(weights):
            response[: len(ids) - k] += given[k:] @ w
        best.append(np.maximum.reduceat(response, start) if len(start) else np.zeros((0, _FILTERS), np.float32))
        if where:
            places.append(np.array([a + response[a:b].argmax(0) for a, b in zip(start, [*start[1:], len(ids)], strict=True)]))
    return np.maximum(np.concatenate(best, axis=1), 0), places


def _parts(weights: np.ndarray) -> list[np.ndarray]:
    """Views of all weights beside the word vectors, in the order of ``_SHAPES``."""
    ends = np.cumsum([math.prod(shape) for shape in _SHAPES])
    return [part.reshape(shape) for part, shape in zip(np.split(weights, ends[:-1]), _SHAPES, strict=True)]


@dataclass
class _Learned:
    """What training changes: word vectors (the last is the padding) and all other weights, each with the sums of its squared gradients."""

    buckets: np.ndarray
    vectors: np.ndarray
    vector_squares: np.ndarray
    weights: np.ndarray
    weight_squares: np.ndarray

    def model(self) -> ToxicityModel:
        *filters, bias, out, offset = _parts(self.weights)
        return ToxicityModel(self.buckets, self.vectors, filters, bias, out, float(offset[0]))


def _untrained(buckets: np.ndarray, seed: int = 7) -> _Learned:
    rng = np.random.default_rng(seed)
    weights = rng.normal(0, 0.3, sum(map(math.prod, _SHAPES))).astype(np.float32)
    *_, bias, _, offset = _parts(weights)
    bias[:], offset[:] = 0, 0
    vectors = rng.normal(0, 0.03, (len(buckets) + 1, _DIMS)).astype(np.float32)
    vectors[-1] = 0
    return _Learned(buckets, vectors, np.full(len(vectors), 1e-3, np.float32), weights, np.full(len(weights), 1e-3, np.float32))


def _train(state: _Learned, ids: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, passes: int, rng: np.random.Generator) -> None:
    """Adagrad on the log loss, in place; texts are given by the vectors of their words, and ``weight`` is that of each text."""
    model, pad = state.model(), len(state.buckets)
    *filters, bias, out, offset = _parts(state.weights)
    *filter_squares, bias_squares, out_squares, offset_squares = _parts(state.weight_squares)
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), _BATCH):
            chosen = order[at : at + _BATCH]
            flat, start = _padded(np.concatenate([ids[i] for i in chosen]), np.concatenate(([0], np.cumsum([len(ids[i]) for i in chosen]))), pad)
            pooled, places = _pooled(model, flat, start, where=True)
            error = (1 / (1 + np.exp(-(pooled @ out + offset))) - labels[chosen]) * weight[chosen] / len(chosen)
            back = error[:, None] * out * (pooled > 0)
            touched, moves = [], []
            for j, (weights, place) in enumerate(zip(filters, places, strict=True)):
                own = back[:, j * _FILTERS : (j + 1) * _FILTERS]
                change = np.zeros(weights.shape, np.float32)
                for k in range(len(weights)):
                    at_word = flat[np.minimum(place + k, len(flat) - 1)]
                    change[k] = np.einsum("nf,nfd->df", own, model.vectors[at_word])
                    touched.append(at_word.ravel())
                    moves.append((own[:, :, None] * weights[k].T[None]).reshape(-1, _DIMS))
                filter_squares[j] += change**2
                weights -= _RATE * change / np.sqrt(filter_squares[j])
                step = own.sum(0)
                bias_squares[j] += step**2
                bias[j] -= _RATE * step / np.sqrt(bias_squares[j])
            change = pooled.T @ error + 1e-4 * out
            out_squares += change**2
            out -= _RATE * change / np.sqrt(out_squares)
            offset_squares += error.sum() ** 2
            offset -= _RATE * error.sum() / np.sqrt(offset_squares)
            rows, place = np.unique(np.concatenate(touched), return_inverse=True)
            change = np.zeros((len(rows), _DIMS), np.float32)
            np.add.at(change, place, np.concatenate(moves))
            state.vector_squares[rows] += (change**2).mean(1)
            state.vectors[rows] -= _RATE * change / np.sqrt(state.vector_squares[rows])[:, None]
            state.vectors[-1] = 0


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the gap at which precision and recall together are best; every score has its weight of either class."""
    order = np.argsort(-scores)
    hits, all_ = np.cumsum(toxic[order]), np.cumsum((toxic + clean)[order])
    f1 = 2 * hits / (all_ + toxic.sum())
    at = int(np.argmax(f1))
    below = scores[order][at + 1] if at + 1 < len(order) else 0.0
    return float(np.clip((scores[order][at] + below) / 2, 0.05, 0.95))


def _bucketed(batches: Batches) -> Batches:
    """Words of labelled texts; a fifth of the texts is held out, equal texts always together."""
    for batch in batches:
        for a, b, words, first in hashed_words(batch["text"], gaps=_GAPS):
            buckets = (words % np.uint64(BUCKETS)).astype(np.int32)
            total = np.concatenate(([0], np.cumsum(buckets, dtype=np.int64)))
            held = pa.array((total[first[1:]] - total[first[:-1]]) % 5 == 0)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(buckets))
            yield pa.record_batch([batch["lang"][a:b], batch["toxic"][a:b], held, lists], names=["lang", "toxic", "held", "words"])


def _lists(column: pa.Array) -> list[np.ndarray]:
    return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1]) if len(column) else []


def _trainer(shared, class_weight: tuple[float, float], round_: int) -> Callable[[Batches], Batches]:
    """Train on the texts of a task; returns the vectors of its words, and all other weights in rows with negative places."""

    def run(batches: Batches) -> Batches:
        start: _Learned = shared.value
        state = _Learned(start.buckets, *(x.copy() for x in (start.vectors, start.vector_squares, start.weights, start.weight_squares)))
        rng, words, labels, n_texts = np.random.default_rng(round_), [], [], 0

        def train() -> None:
            passes = -(-_STEPS * _BATCH // (ROUNDS * len(labels)))
            _train(state, words, np.array(labels), np.array(class_weight)[labels], passes, rng)
            words.clear()
            labels.clear()

        for batch in batches:
            words += [_known(start.buckets, w).astype(np.int32) for w in _lists(batch["words"])]
            labels += batch["toxic"].to_pylist()
            n_texts += batch.num_rows
            if len(labels) >= HELD_TEXTS:
                train()
        if labels:
            train()
        if not n_texts:
            return
        moved = np.flatnonzero(state.vector_squares[:-1] != start.vector_squares[:-1])
        rest = np.concatenate([state.weights, state.weight_squares])
        rest = np.append(rest, np.zeros(-len(rest) % _DIMS, np.float32)).reshape(-1, _DIMS)
        place = np.concatenate([moved, -1 - np.arange(len(rest))])
        values = np.concatenate([state.vectors[moved], rest])
        squares = np.concatenate([state.vector_squares[moved], np.zeros(len(rest), np.float32)])
        yield pa.record_batch([pa.array(place), pa.array(squares), *map(pa.array, values.T.copy())], names=["place", "squares", *_VALUES])

    return run


def _fitted(texts: DataFrame, class_weight: tuple[float, float]) -> _Learned:
    """Train on all ``texts`` (toxic, words): a word's vector is averaged over the tasks that have it, all else over all tasks."""
    seen = texts.select(F.explode(F.array_distinct("words")).alias("bucket")).groupBy("bucket").agg(F.count("*").alias("texts"))
    state = _untrained(np.sort(seen.where(F.col("texts") >= LEAST_TEXTS).select("bucket").toArrow()["bucket"].to_numpy()))
    fields = ", ".join(f"{name} float" for name in ("squares", *_VALUES))
    for round_ in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(state)
        learned = texts.select("toxic", "words").mapInArrow(_trainer(shared, class_weight, round_), f"place long, {fields}")
        mean = learned.groupBy("place").agg(*(F.avg(c).cast("float").alias(c) for c in ("squares", *_VALUES))).toArrow()
        shared.unpersist()
        place, values = mean["place"].to_numpy(), np.stack([mean[c].to_numpy() for c in _VALUES], axis=1)
        words = place >= 0
        state.vectors[place[words]], state.vector_squares[place[words]] = values[words], mean["squares"].to_numpy()[words]
        rest = values[~words][np.argsort(-place[~words])].ravel()
        state.weights, state.weight_squares = rest[: len(state.weights)].copy(), rest[len(state.weights) : 2 * len(state.weights)].copy()
    return state


def _set_thresholds(model: ToxicityModel, texts: DataFrame, share: float) -> None:
    """Choose the thresholds from the scores of ``texts`` (lang, toxic, words), counted in small steps."""

    def score(batches: Batches) -> Batches:
        for batch in batches:
            if batch.num_rows:
                first = np.concatenate(([0], np.cumsum(batch["words"].value_lengths().to_numpy())))
                steps = np.rint(model.scores(batch["words"].flatten().to_numpy(), first) * _SCORE_STEPS).astype(np.int32)
                yield pa.record_batch([batch["lang"], batch["toxic"], pa.array(steps)], names=["lang", "toxic", "step"])

    scored = texts.select("lang", "toxic", "words").mapInArrow(score, "lang string, toxic int, step int")
    found = scored.groupBy("lang", "step").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).toArrow()
    toxic, clean, steps = (found[c].to_numpy() for c in ("toxic", "clean", "step"))
    if not toxic.sum() or not clean.sum():
        return
    weight = share / toxic.sum(), (1 - share) / clean.sum()

    def best(own: np.ndarray) -> float:
        counts = [np.bincount(steps[own], part[own], _SCORE_STEPS + 1) for part in (toxic, clean)]
        some = np.flatnonzero(counts[0] + counts[1])
        return _best_threshold(some / _SCORE_STEPS, counts[0][some] * weight[0], counts[1][some] * weight[1])

    model.threshold = best(np.ones(len(steps), bool))
    langs = np.array(found["lang"].to_pylist(), object)
    for lang in {x for x in langs if x is not None}:
        own = langs == lang
        if toxic[own].sum() >= 20 and clean[own].sum() >= 20:
            model.by_language[str(lang)] = best(own)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all texts of ``docs`` (doc_id, text, lang) that ``labels`` (doc_id, toxic 0 or 1) marks.

    A fifth of them sets the decision thresholds: one for all texts, and one for each language with enough toxic
    examples. Labels or ids that are null are ignored. Without both classes, every text gets the share of toxic labels.
    ``lang`` never enters a score.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = dict(marked.groupBy("toxic").count().collect())
    total = sum(counts.values())
    share = counts.get(1, 0) / total if total else 0.0
    texts = docs.select("doc_id", "lang", "text").join(marked.hint("merge"), "doc_id")  # sorted by id: the same model each time
    texts = texts.select("lang", "toxic", "text").mapInArrow(_bucketed, "lang string, toxic int, held boolean, words array<int>")
    texts = stored(texts, "labelled-texts", last_use=True).coalesce(max(1, round(total / TASK_TEXTS)))
    sizes = dict(texts.where("not held").groupBy("toxic").count().collect())
    if len(sizes) < 2:
        model = _untrained(np.zeros(0, np.int32)).model()
        model.out[:], model.offset = 0, float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return model
    n = sum(sizes.values())
    model = _fitted(texts.where("not held"), (0.5 * n / sizes[0], 0.5 * n / sizes[1])).model()  # both classes weigh alike
    model.offset += float(np.log((share + 1e-6) / (1 - share + 1e-6)))  # now as often toxic as the labels say
    _set_thresholds(model, texts.where("held"), share)
    return model


def _scorer(model: ToxicityModel, names: list[str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for a, b, words, first in hashed_words(batch["text"], gaps=_GAPS):
                scores = model.scores((words % np.uint64(BUCKETS)).astype(np.int32), first)
                limits = [model.by_language.get(x, model.threshold) for x in batch["lang"][a:b].to_pylist()]
                yield pa.record_batch([*(batch[n][a:b] for n in names), pa.array(scores.astype(float)), pa.array(scores >= limits)], names=[*names, "toxicity", "is_toxic"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (text, lang and any other columns) with ``toxicity`` (0 to 1) and ``is_toxic``.

    ``is_toxic`` compares the score with the threshold of the row's language, or the common one where the
    language is null or was too rare to calibrate. Null and empty texts are scored as texts without words.
    Columns of ``docs`` that have the names of the two new ones are replaced.
    """
    docs = docs.drop("toxicity", "is_toxic")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(_scorer(model, docs.columns), f"{fields}, toxicity double, is_toxic boolean")
