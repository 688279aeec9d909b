"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

A linear model over the words of a text is trained with the non-negative risk
estimator for positive and unlabelled data: the risk of calling a text clean
is measured on unlabelled texts, less the share that toxic texts contribute at
the class prior, and never counts below zero."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.memory import WordMemory, by_bytes

BUCKETS = 1 << 20
POSITIVES, UNLABELLED = 3000, 9000
_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Hashed features of a run of non-space characters: each word in it, and the
    first four and five letters of longer words, which inflected forms share."""
    out = []
    for w in _WORD.findall(word.lower()):
        out.append(crc32(w.encode()) % BUCKETS)
        out += [crc32(f"{w[:n]}-".encode()) % BUCKETS for n in (4, 5) if len(w) > n]
    return out


def text_features(texts: pa.Array, known: WordMemory, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text number and feature.  ``known`` remembers the
    features of words, only those in the sorted array ``keep`` if it is given."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    lists = pc.split_pattern(texts, " ")
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    wanted = None if keep is None else set(keep.tolist())
    known.make_room()
    new = [w for w in distinct if w not in known]
    found = map(word_features, new)
    known.learn(new, [x if wanted is None else [f for f in x if f in wanted] for x in found], 64)
    features = [known[w] for w in distinct]
    length = np.fromiter(map(len, features), np.int64, len(features))
    flat = np.fromiter((f for x in features for f in x), np.int64, int(length.sum()))
    first = np.cumsum(length) - length
    which = words.indices.to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    some = length[which] > 0
    which, row = which[some], row[some]
    n = length[which]
    at = np.arange(n.sum()) + np.repeat(first[which] - (np.cumsum(n) - n), n)
    pairs = np.unique(np.repeat(row, n) * BUCKETS + flat[at])
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class ToxicityModel:
    """Weights of the features that matter, sorted by feature, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    _known: WordMemory = field(default_factory=WordMemory)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": WordMemory()}

    def scores(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate([np.zeros(0), *map(self._scores, by_bytes(texts, texts))])

    def _scores(self, texts: pa.Array) -> np.ndarray:
        row, feature = text_features(texts, self._known, self.features)
        weight = self.weights[np.searchsorted(self.features, feature)] if len(feature) else np.zeros(0)
        return _sigmoid(self.bias + np.bincount(row, weights=weight, minlength=len(texts)))

    def score(self, text: Column) -> Column:
        """The score of a text column, 0 to 1; null counts as empty."""
        return F.arrow_udf(lambda texts: pa.array(self.scores(texts)), "double")(text.cast("string"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _without_copies(docs: list[np.ndarray]) -> list[np.ndarray]:
    """One text of each group of near copies, which would otherwise outvote others.

    Texts count as copies if the same eight features come first in a scrambled
    order; that holds for most pairs that differ in a few words."""
    first = {np.sort(x.astype(np.int64) * 2654435761 % (1 << 32))[:8].tobytes(): x for x in reversed(docs)}
    return list(first.values())[::-1]


def fit(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.1, decay: float = 3e-4
) -> ToxicityModel:
    """Minimise prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic)) with
    the logistic loss by Adam.  While the second part is negative, the step
    goes against its gradient instead, so that it can't be over-fitted.

    Only features that are three times as common in toxic texts as in clean
    ones, and that by more than chance, get a weight; the clean share follows
    from the unlabelled texts and the prior.  Without toxic or unlabelled texts
    the model calls everything clean."""
    positive, unlabelled = _without_copies(positive), _without_copies(unlabelled)
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -10.0)
    share = [np.bincount(np.concatenate(x), minlength=BUCKETS) / len(x) for x in (positive, unlabelled)]
    clean = np.maximum(share[1] - prior * share[0], 0) / (1 - prior)
    surplus = (share[0] - clean) * len(positive)
    features = np.flatnonzero((surplus > 2.5 * np.sqrt(1 + clean * len(positive))) & (share[0] > 3 * clean))
    docs = positive + unlabelled
    row = np.repeat(np.arange(len(docs)), [len(x) for x in docs])
    flat = np.concatenate(docs)
    some = np.isin(flat, features)
    row, at = row[some], np.searchsorted(features, flat[some])
    toxic = np.arange(len(docs)) < len(positive)
    n = np.where(toxic, len(positive), len(unlabelled))
    w = np.zeros(len(features) + 1)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(row, weights=w[at], minlength=len(docs))
        clean_loss = np.logaddexp(0, z)
        rest = clean_loss[~toxic].mean() - prior * clean_loss[toxic].mean()
        p = _sigmoid(z)
        against = np.where(toxic, -prior * p, p) / n
        slope = np.where(toxic, prior * (p - 1), 0) / n + against if rest >= 0 else -against
        g = np.append(np.bincount(at, weights=slope[row], minlength=len(features)), slope.sum())
        g[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(features, w[:-1], float(w[-1]))


def held_out(doc_id: Column) -> Column:
    """Every fifth document by the checksum of its id; never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The sample is bounded: at most ``positives`` texts labelled toxic and
    ``unlabelled`` others with or without a label, both picked by a hash of the
    id and none of them held out.  The class prior is the share of toxic among
    labelled texts.  Rows without an id are not learnt from, and near copies,
    repeated rows among them, count once.  If either table is empty, the model
    calls everything clean."""
    order = F.xxhash64("doc_id", F.lit(1))
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = [r.doc_id for r in known.where("toxic = 1").orderBy(order, "doc_id").limit(positives).collect()]
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    other = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id", F.lit(2)), "doc_id").limit(unlabelled).collect()]
    sample = docs.sparkSession.createDataFrame(
        [(i, True) for i in toxic] + [(i, False) for i in other], "doc_id long, positive boolean"
    )

    def extract(texts: pa.Array) -> pa.Array:
        row, feature = text_features(texts, WordMemory())
        offsets = np.searchsorted(row, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(feature.astype(np.int32)))

    features = F.arrow_udf(extract, "array<int>")("text").alias("features")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    found = rows.select("doc_id", "positive", features).toArrow().sort_by([("doc_id", "ascending")])
    lists = found["features"].combine_chunks()
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    sets = [values[a:b] for a, b in zip(ends, ends[1:])]
    flags = found["positive"].to_pylist()
    pick = lambda flag: [x for x, y in zip(sets, flags) if y is flag]
    return fit(pick(True), pick(False), min(max(prior, 1e-3), 0.5))
