"""Find toxic passages as maximum-scoring segments of word log-odds.

Words and their beginnings get log-odds between toxic and clean documents,
shrunk by a Dirichlet prior that follows their overall frequency. A linear scan
finds every maximal segment of positive total in a document. How high segments
reach in clean documents has an exponential tail; a segment counts by how
unlikely that tail makes it in a text of its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bit_table, by_filter, filter_bits, slot_of, stored, text_of

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
STRONG = 2.0
REST = -0.05
FLUSH = 200_000


def terms(word: str) -> list[str]:
    """The word itself and, marked by a closing star, its beginnings."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


@dataclass
class Model:
    """Term scores, the tail of clean segments (rate per word and decay) and the final logistic curve."""

    scores: dict[str, tuple[float, float]]
    decay: float = 1.0
    rate: float = 1e-4
    bias: float = -4.0
    slope: float = 2.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def word_score(self, word: str) -> float:
        """Log-odds of the word's term with the most certain evidence, if strong; slightly negative otherwise.

        Weak log-odds say more about a text's language or subject than about
        insults, and would add up over a long text.
        """
        score = self.known.get(word)
        if score is None:
            if len(self.known) > FLUSH:
                self.known.clear()
            found = [self.scores[t] for t in terms(word) if t in self.scores]
            odds = max(found, key=lambda s: abs(s[1]))[0] if found else REST
            score = self.known[word] = odds if odds >= STRONG else REST
        return score

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and (first word, word after the last, total score) of every maximal segment.

        Repeating a word nearby is no further evidence: it regains only what the
        words since its last use have taken off, up to its full score.
        """
        words = WORD.findall(text.lower())
        strong = {w: s for w in set(words) if (s := self.word_score(w)) > 0}
        scores, last = np.full(len(words), REST), {}
        for i, w in enumerate(words) if strong else ():
            if w in strong:
                scores[i] = min(strong[w], -REST * (i - last[w] - 1)) if w in last else strong[w]
                last[w] = i
        return len(words), segments(scores)

    def evidence(self, words: int, totals: Iterable[float]) -> float:
        """Sum of -ln(expected number of such segments in clean text of this length), over those expected less than once."""
        return sum(max(0.0, self.decay * s - np.log(self.rate * max(words, 1))) for s in totals)

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.slope * np.log1p(evidence), -30, 30))))


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, total), in linear time.

    Every segment has a positive total, no part of it scores higher, and it
    can't grow into a longer one of which that also holds. Each one found points
    to the last before it that starts from a lower total, so none is passed
    over twice.
    """
    before = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before the start, total at the end, pointer
    for i in np.flatnonzero(scores > 0):
        start, low, high, j = int(i), before[i], before[i + 1], len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, _, low, _, earlier = found[j]
            del found[j:]
            j = earlier
        found.append((start, int(i) + 1, low, high, j))
    return [(a, b, float(high - low)) for a, b, low, high, _ in found]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        totals: dict[str, list[int]] = {}
        for label in (0, 1):
            for word, n in seen[label].items():
                for t in terms(word):
                    totals.setdefault(t, [0, 0])[label] += n
            seen[label].clear()
        counts = np.array(list(totals.values()), dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), counts[:, 0], counts[:, 1]], names=["term", "clean", "toxic"])

    for batch in batches:
        for label, text in zip(batch.column("_label").to_pylist(), batch.column("_text"), strict=True):
            seen[label].update(set(WORD.findall(text.as_py().lower())))
            if len(seen[0]) + len(seen[1]) > FLUSH:
                yield flush()
    yield flush()


def _segment_rows(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.passages(t.as_py()) for t in batch.column("_text")]
        totals = pa.array([[s for _, _, s in p] for _, p in found], pa.list_(pa.float64()))
        words = pa.array([n for n, _ in found], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("_label"), words, totals], names=["_label", "words", "totals"])


def _scored(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("total", pa.float64())]))
    for batch in batches:
        found = [model.passages(t.as_py()) for t in batch.column("_text")]
        score = [model.probability(model.evidence(n, [s for _, _, s in p])) for n, p in found]
        kept = [[dict(zip(("start", "end", "total"), x, strict=True)) for x in p if model.evidence(n, [x[2]]) > 0] for n, p in found]
        yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(score, pa.float64()), pa.array(kept, kind)], names=["_id", "score", "passages"])


def labelled(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(_label, _text) of the documents that have a 0/1 label; only those are shuffled."""
    marks = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    bits = filter_bits(marks.count())
    slot = slot_of(F.xxhash64("_id"), bits)
    source = docs.select(F.col(id_col).alias("_id"), text_of(text_col).alias("_text"))
    source = by_filter(source, bit_table(marks.select(slot.alias("slot"))), slot)
    # Merged at every size, so that disk use on a large table follows from that on a small one.
    return source.join(marks.hint("merge"), "_id").select("_label", "_text")


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", prior: float = 1000.0) -> Model:
    """Learn from every labelled document; labels other than 0 and 1 are skipped.

    A term counts if a likelihood ratio, taken half a document nearer to what
    chance gives, sets its share among toxic documents apart by three standard
    errors; that also holds for terms that clean documents never have. The model
    keeps every such term that can change a word's score. `prior` is the weight
    of the Dirichlet prior in words. Without labels of both kinds all texts get
    the same low score.
    """
    train = stored(labelled(docs, labels, label_col), "labelled-texts")
    counts = train.mapInArrow(_count_terms, "term string, clean long, toxic long")
    counts = stored(counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "term-counts")
    total = counts.where("term not like '%*'").agg(F.sum("clean"), F.sum("toxic")).first()
    if not total[0] or not total[1]:
        return Model({})
    share = (F.col("clean") + F.col("toxic")) * (prior / sum(total))
    seen = F.col("clean") + F.col("toxic")
    chance = seen * (total[1] / sum(total))
    gap = F.col("toxic") - chance
    found = chance + F.signum(gap) * F.greatest(F.abs(gap) - 0.5, F.lit(0.0))
    toxic, clean = found + share, seen - found + share
    odds = F.log(toxic / (total[1] + prior - toxic)) - F.log(clean / (total[0] + prior - clean))
    ratio = found * F.log(found / chance) + (seen - found) * F.log((seen - found) / (seen - chance))
    certain = F.signum(gap) * F.sqrt(2 * F.greatest(ratio, F.lit(0.0)))
    kept = counts.select("term", odds.alias("odds"), certain.alias("certain")).where("abs(certain) >= 3")
    # A weak term matters only where it outweighs a strong one of the same word, which then begins alike.
    family = F.substring("term", 1, min(STEMS)).alias("family")
    strong = kept.where(F.col("odds") >= STRONG).select(family).distinct()
    kept = kept.withColumn("family", family).join(strong, "family", "left_semi").collect()
    model = Model({r["term"]: (min(r["odds"], 8.0), r["certain"]) for r in kept})

    # The tail of clean documents' segments above the median: exponential excess and count per word.
    found = stored(train.mapInArrow(partial(_segment_rows, model=model), "_label int, words long, totals array<double>"), "segments")
    clean_docs = found.where("_label = 0")
    peaks = clean_docs.select(F.explode("totals").alias("s"))
    middle = peaks.agg(F.expr("approx_percentile(s, 0.5)")).first()[0]
    words = clean_docs.agg(F.sum("words")).first()[0] or 1
    if middle is not None:
        over = peaks.where(F.col("s") >= middle).agg(F.count("*"), F.avg(F.col("s") - middle)).first()
        model.decay = 1 / max(over[1], 0.1)
        model.rate = over[0] / words * float(np.exp(min(model.decay * middle, 50)))

    # The last step is a curve of one variable, so counts in narrow bins of it hold all that it needs.
    tail = f"{model.decay}D * s - ln({model.rate}D * greatest(words, 1))"
    evidence = F.expr(f"log1p(aggregate(totals, 0D, (a, s) -> a + greatest(0D, {tail})))")
    bins = found.groupBy(F.round(evidence, 2).alias("x"), "_label").count().collect()
    model.bias, model.slope = logistic([(r["x"], r["_label"], r["count"]) for r in bins])
    return model


def logistic(points: list[tuple[float, int, int]], ridge: float = 1.0) -> tuple[float, float]:
    """Bias and slope of a logistic curve through counted 0/1 points, by Newton's method."""
    x, y, n = np.array(points, dtype=float).T
    features, w = np.stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ features, -30, 30)))
        step = np.linalg.solve((features * (n * p * (1 - p))) @ features.T + ridge * np.eye(2), features @ (n * (y - p)) - ridge * w)
        w = w + np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, score (0 to 1) and significant passages as word ranges with their log-odds.

    Words are runs of letters, counted from 0. A null or empty text has no
    passage and the lowest score. Repeated rows and null ids are scored like
    others; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("_id"), text_of(text_col).alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, score double, passages array<struct<start: bigint, end: bigint, total: double>>"
    return source.mapInArrow(partial(_scored, model=model), schema).withColumnRenamed("_id", id_col)
