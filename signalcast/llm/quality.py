"""A quality classifier made of a few weighted rules over text statistics.

Shallow trees propose rules, such as "many capitals and few distinct words"; a logistic regression with
an absolute penalty keeps the useful ones and weighs them; the result is one column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.llm.matches import bound
from signalcast.llm.trees import Test, fit_forest, paths


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of the whole text; null counts as empty, and shares of nothing are 0."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    words, lines = F.split(text, r"\s+"), F.split(text, "\n")

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "log_chars": F.log1p(chars.cast("double")),
        "word_chars": share(chars, F.size(words)),
        "capital_share": share(chars - F.length(F.regexp_replace(text, r"\p{Lu}+", "")), chars),
        "symbol_share": share(chars - F.length(F.regexp_replace(text, r"[^\p{L}\p{N}\s.,]+", "")), chars),
        "digit_share": share(count("[0-9]"), chars),
        "stops_per_word": share(count("[.,]"), F.size(words)),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "distinct_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
    }


@dataclass
class RuleModel:
    """Chance of label 1: the logistic function of the intercept and the weights of the rules that hold."""

    names: list[str]
    intercept: float
    rules: list[tuple[tuple[Test, ...], float]]

    def score(self, row: Column | None = None) -> Column:
        """The chance for the statistics in a struct, or else in columns of their names."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, self.names, row), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def score_text(self, text: Column) -> Column:
        """The chance for a text.  As one expression it reads the text once, also in a filter."""
        return bound(F.struct(*(c.alias(n) for n, c in text_statistics(text).items())), self.score)

    def __str__(self) -> str:
        said = [
            " and ".join(f"{self.names[f]} {'<=' if most else '>'} {limit:.4g}" for f, most, limit in rule) + f": {w:+.2f}"
            for rule, w in sorted(self.rules, key=lambda r: -abs(r[1]))
        ]
        return "\n".join([f"always: {self.intercept:+.2f}", *said])


def holds(rule: tuple[Test, ...], names: list[str], row: Column | None = None) -> Column:
    held = F.lit(True)
    for feature, most, limit in rule:
        value = F.col(names[feature]) if row is None else row[names[feature]]
        held = held & (value <= limit if most else value > limit)
    return held


def fit_rules(
    rows: DataFrame, names: list[str], label: str, sample_key: str, most_rows: int = 20_000, penalty: float = 0.002
) -> RuleModel:
    """Fits rules on about ``most_rows`` labelled rows, chosen by a hash of ``sample_key``, or on all if fewer.

    Rows with a null label are left out.  With no rows, or only one label, the model has no rules and
    gives the labels' mean (one half without rows).
    """
    rows = rows.where(F.col(label).isNotNull())
    total, ones = rows.agg(F.count(label), F.coalesce(F.sum(label), F.lit(0))).first()
    if ones in (0, total):
        return RuleModel(names, 0.0 if not total else 20.0 if ones else -20.0, [])
    parts = 1 << 30
    fits = F.pmod(F.xxhash64(sample_key), F.lit(parts)) < int(min(1.0, most_rows / total) * parts)
    # One row in each of a few blocks per task: a small, fixed table that the trainers read many times.
    sample = rows.where(fits).select(*names, F.col(label).cast("double").alias(label)).repartition(4).cache()
    rules = sorted(set().union(*(paths(tree) for tree in fit_forest(sample, names, label, trees=24, depth=3))))
    flags = [f"__r{i}" for i in range(len(rules))]
    marked = sample.select(label, *(holds(r, names).cast("double").alias(f) for r, f in zip(rules, flags, strict=True)))
    vectors = VectorAssembler(inputCols=flags, outputCol="__x").transform(marked).select("__x", label)
    lasso = LogisticRegression(
        featuresCol="__x", labelCol=label, elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False
    ).fit(vectors)
    sample.unpersist()
    kept = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return RuleModel(names, float(lasso.intercept), kept)
