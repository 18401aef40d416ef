"""Text quality as a sparse ensemble of readable rules over text statistics.

Boosted trees propose rules: every path from a root is a conjunction of
thresholds on statistics. A logistic regression with an L1 penalty keeps the
few that matter. Statistics, rules and score are all Spark column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored, text_of
from salesmart.llm.toxicity import labelled

Condition = tuple[str, str, float]


def statistics(text: Column) -> dict[str, Column]:
    """Shares and lengths that tell prose from tables, shouting, repetition and symbol noise."""
    length = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")
    count = F.size(words)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    return {
        "characters": F.length(text).cast("double"),
        "word_length": length / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "capitals": share(r"\p{Lu}"),
        "digits": share("[0-9]"),
        "sentence_ends": share("[.!?]"),
        "exclamations": share("!"),
        "commas": share(","),
        "symbols": share(r"[^\p{L}\p{M}\p{N}\s.,;:!?'\"()\-]"),
        "line_breaks": share("\n"),
    }


@dataclass(frozen=True)
class Model:
    """Rules with their weights; a text's log-odds are the bias and the weights of the rules that it meets."""

    bias: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...] = ()

    def column(self) -> Column:
        """The probability of good quality, from columns named like the statistics."""
        total = F.lit(self.bias)
        for weight, rule in self.rules:
            total = total + F.when(meets(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def meets(rule: tuple[Condition, ...]) -> Column:
    met = F.lit(True)
    for name, sign, limit in rule:
        met = met & (F.col(name) <= limit if sign == "<=" else F.col(name) > limit)
    return met


def tree_rules(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """Every path of a printed tree ensemble, inner nodes included, with repeated tests merged."""
    found: dict[tuple[Condition, ...], None] = {}
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not test:
            continue
        depth = len(test[1])
        path = [(d, c) for d, c in path if d < depth] + [(depth, (names[int(test[2])], test[3], float(test[4])))]
        tightest: dict[tuple[str, str], float] = {}
        for _, (name, sign, limit) in path:
            old = tightest.get((name, sign), limit)
            tightest[name, sign] = min(old, limit) if sign == "<=" else max(old, limit)
        found[tuple(sorted((n, s, x) for (n, s), x in tightest.items()))] = None
    return list(found)


def fit(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", most_rows: int = 20_000, trees: int = 15, penalty: float = 0.001
) -> Model:
    """Learn rules and weights from at most `most_rows` labelled documents, chosen by a hash of their text.

    Labels other than 0 and 1 are skipped. Without labels of both kinds every
    text gets the share of good labels (0.5 without any) as its score.
    """
    stats = statistics(F.col("_text"))
    names = list(stats)
    rows = labelled(docs, labels, label_col).select("_label", F.xxhash64("_text").alias("_order"), *[c.alias(n) for n, c in stats.items()])
    rows = stored(rows.orderBy("_order", "_label").limit(most_rows).drop("_order"), "quality-sample").coalesce(1)
    good, count = rows.agg(F.sum("_label"), F.count("*")).first()
    if not count or good in (0, count):
        return Model({0: -4.0, count: 4.0}[good] if count else 0.0)
    sample = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    grown = GBTClassifier(labelCol="_label", maxIter=trees, maxDepth=3, stepSize=0.3, seed=7).fit(sample.select("_label", "features"))
    rules = tree_rules(grown.toDebugString, names)
    met = rows.select("_label", *[meets(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    met = VectorAssembler(inputCols=met.columns[1:], outputCol="features").transform(met).select("_label", "features")
    lasso = LogisticRegression(labelCol="_label", regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=50).fit(met)
    weights = [(float(w), r) for w, r in zip(lasso.coefficients, rules, strict=True) if w]
    return Model(float(lasso.intercept), tuple(weights))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and score (0 to 1, higher for better texts).

    Null and empty texts are scored by the same rules from their statistics.
    Repeated rows and null ids are scored like others; other columns are ignored.
    """
    stats = statistics(F.col("_text"))
    rows = docs.select(F.col(id_col).alias("_id"), text_of(text_col).alias("_text"))
    rows = rows.select("_id", *[c.alias(n) for n, c in stats.items()])
    return rows.select(F.col("_id").alias(id_col), model.column().alias("score"))
