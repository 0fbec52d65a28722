"""Model fitting and inference: standardization, random-forest regression and saved bundles.

A *bundle* is everything scoring needs: the fitted MLlib forest, the scaler statistics of the
training rows, the ordered feature names and whether the target went through the signed log.
It is saved with Spark's own writers (the forest with ``MLWriter``, the statistics and metadata
as Parquet and JSON) so any executor can load it from the shared folder.

A forest compares each feature with a few thresholds only, so it predicts one value for all rows of a *cell*, a
combination of ranges between them.  A bundle trained on more rows than cells holds these values, and scoring looks them
up instead of walking through every tree for every row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from signalcast.functions.scalar import signed_exp, signed_log
from signalcast.operators.cell_forest import cell_forest, with_cells
from signalcast.session import exists, new_path

VECTOR_COL = "_features"
LABEL_COL = "_label"
RAW_PREDICTION_COL = "_raw_prediction"
CELL_COL = "_cell"
MOST_CELLS = 1 << 15


@dataclass(frozen=True)
class ForestParams:
    """Forest settings; the defaults are the original model's (200 trees of depth 12)."""

    num_trees: int = 200
    max_depth: int = 12
    seed: int = 42
    max_bins: int = 32
    feature_subset: str = "all"
    rows_per_fit_partition: int = 2_500
    most_fit_partitions: int = 32
    most_rows_per_fit_partition: int = 1_000_000
    max_memory_mb: int | None = None


@dataclass(frozen=True)
class ScalerStats:
    """Mean and population standard deviation (1 where it is 0) per feature, in model order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    n_train: int


@dataclass(frozen=True)
class CellValues:
    """The forest's output in each cell: its thresholds of each feature, and a small table of cells and values."""

    edges: tuple[np.ndarray, ...]
    values: DataFrame

    @property
    def bins(self) -> int:
        return 1 + max(len(e) for e in self.edges)


@dataclass(frozen=True)
class Bundle:
    forest: RandomForestRegressionModel
    scaler: ScalerStats | None
    features: tuple[str, ...]
    target_transform: bool
    cells: CellValues | None = None


class BundleNotFoundError(FileNotFoundError):
    """Raised when a folder holds no saved bundle; scoring cannot proceed without one."""


def scaler_table(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: ``feature, position, n_train, mean, scale`` over the given rows.

    ``scale`` is the population standard deviation, replaced by 1 when all values are equal (rounding can
    leave a trace of a deviation then).  One aggregate computes every feature's statistics, partially on each partition.
    """
    aggs = [F.count(F.lit(1)).alias("n_train")]
    for i, name in enumerate(features):
        aggs += [F.avg(name).alias(f"m{i}"), F.stddev_pop(name).alias(f"s{i}"), (F.min(name) == F.max(name)).alias(f"c{i}")]
    wide = train.agg(*aggs)
    entries = []
    for i, name in enumerate(features):
        scale = F.when(F.col(f"c{i}"), F.lit(1.0)).otherwise(F.col(f"s{i}"))
        entries.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.lit(i).alias("position"),
                F.col("n_train").alias("n_train"),
                F.col(f"m{i}").alias("mean"),
                scale.alias("scale"),
            )
        )
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def fit_scaler(train: DataFrame, features: Sequence[str]) -> ScalerStats:
    """Fits the scaler on training rows; only the per-feature statistics reach the driver."""
    rows = sorted(scaler_table(train, features).collect(), key=lambda r: r["position"])
    n_train = int(rows[0]["n_train"]) if rows else 0
    return ScalerStats(
        features=tuple(features),
        means=tuple(float(r["mean"]) if r["mean"] is not None else 0.0 for r in rows),
        scales=tuple(float(r["scale"]) if r["scale"] is not None else 1.0 for r in rows),
        n_train=n_train,
    )


def scaled_columns(stats: ScalerStats | None, features: Sequence[str]) -> list[Column]:
    """``(x - mean) / scale`` per feature as literal arithmetic, or the raw columns without a scaler."""
    if stats is None:
        return [F.col(f).alias(f) for f in features]
    cols = []
    for name, mean, scale in zip(stats.features, stats.means, stats.scales):
        cols.append(((F.col(name) - F.lit(mean)) / F.lit(scale)).alias(name))
    return cols


def apply_scaler(df: DataFrame, stats: ScalerStats | None, features: Sequence[str]) -> DataFrame:
    """Replaces the feature columns by their standardized values; other columns pass through."""
    replacements = dict(zip(features, scaled_columns(stats, features)))
    return df.select(*[replacements.get(c, F.col(c)) for c in df.columns])


class InfiniteFeatureError(ValueError):
    """A model feature holds an infinite value, which a forest cannot use."""


def check_finite(df: DataFrame, features: Sequence[str]) -> None:
    """Raises naming the first feature that holds an infinite value; a forest cannot use them."""
    inf = F.lit(float("inf"))
    flags = [F.max(F.when(F.abs(F.col(f)) == inf, 1).otherwise(0)).alias(f) for f in features]
    row = df.agg(*flags).collect()[0]
    for name in features:
        if row[name]:
            raise InfiniteFeatureError(f"column {name} holds infinite values; the model cannot be fitted on them")


def _memory_mb(text: str | None, default_mb: int = 1024) -> int:
    if not text:
        return default_mb
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    t = text.strip().lower().rstrip("b")
    if t and t[-1] in units:
        return int(float(t[:-1]) * units[t[-1]])
    return int(float(t))


def histogram_memory_mb(spark: SparkSession) -> int:
    """Memory one training task may use for split statistics: a share of its JVM heap.

    More memory lets each pass over the data grow more tree nodes, so deep forests need fewer
    passes; the share keeps concurrent tasks within the heap.  The result lies in [256, 2048].
    """
    sc = spark.sparkContext
    local = sc.master.startswith("local")
    heap = _memory_mb(spark.conf.get("spark.driver.memory" if local else "spark.executor.memory", None))
    cores = sc.defaultParallelism if local else int(spark.conf.get("spark.executor.cores", "1") or 1)
    return int(min(2048, max(256, heap * 0.4 / max(1, cores))))


def fit_partitions(n_train: int, params: ForestParams) -> int:
    """Partitions of the training rows.

    Every partition sends statistics of all nodes that a pass grows, hundreds of megabytes for a deep forest however few
    rows it has.  Their number therefore stops growing at ``most_fit_partitions``, until partitions would get too large.
    """
    wanted = min(params.most_fit_partitions, math.ceil(n_train / params.rows_per_fit_partition))
    return max(1, wanted, math.ceil(n_train / params.most_rows_per_fit_partition))


def _forest_from_cells(rows: DataFrame, features: Sequence[str], n: int, params: ForestParams) -> RandomForestRegressionModel:
    """The forest of :func:`cell_forest` as an MLlib model.

    MLlib makes models of given trees only by loading them, so the trees take the place of those in a saved forest of one row.
    """
    spark, path = rows.sparkSession, new_path(rows.sparkSession, "grown")
    nodes = cell_forest(rows, features, n, trees=params.num_trees, depth=params.max_depth, bins=params.max_bins, seed=params.seed)
    one = spark.createDataFrame([[0.0] * (len(features) + 1)], [*features, LABEL_COL])
    assembled = VectorAssembler(inputCols=list(features), outputCol=VECTOR_COL).transform(one)
    settings = dict(numTrees=params.num_trees, maxDepth=params.max_depth, maxBins=params.max_bins, featureSubsetStrategy="all", seed=params.seed)
    RandomForestRegressor(featuresCol=VECTOR_COL, labelCol=LABEL_COL, predictionCol=RAW_PREDICTION_COL, **settings).fit(assembled).save(path)
    mean, splits = F.col("label") / F.col("weight"), F.col("feature") >= 0
    node = {
        "id": F.col("id"),
        "prediction": mean,
        "impurity": F.greatest(F.col("square") / F.col("weight") - mean * mean, F.lit(0.0)),
        "impurityStats": F.array("weight", "label", "square"),
        "rawCount": F.col("weight").cast("long"),
        "gain": F.when(splits, F.col("gain") / F.col("weight")).otherwise(-1.0),
        "leftChild": F.when(splits, F.col("child")).otherwise(-1),
        "rightChild": F.when(splits, F.col("child") + 1).otherwise(-1),
        "split": F.struct(
            F.col("feature").alias("featureIndex"),
            F.when(splits, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        ),
    }
    found = nodes.select(F.col("tree").alias("treeID"), F.struct(*(value.alias(name) for name, value in node.items())).alias("nodeData"))
    found.write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestRegressionModel.load(path)


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: Column,
    params: ForestParams,
) -> RandomForestRegressionModel:
    """Fits a regression forest on already-scaled features.

    A table with more rows than combinations of its features' bins is summed up by these first, since MLlib would go over all
    rows and gather statistics of every node for each tree level.

    In MLlib's own training, rows are hash-partitioned by ``(series_id, ts)`` into a number of partitions derived
    from the row count and sorted, so the same rows and seed always grow the same forest whatever
    the cluster size or input layout, while each tree level's statistics are gathered in parallel
    over those partitions.
    """
    n_train = train.count()
    if n_train > params.max_bins ** len(features) and params.feature_subset == "all":
        return _forest_from_cells(train.select("series_id", "ts", *features, label.alias("label")), features, n_train, params)
    parts = fit_partitions(n_train, params)
    # In long partitions, rows with similar features follow each other: they update the same nodes' statistics, which stay in the cache.
    similar = features if n_train > parts * params.rows_per_fit_partition else []
    prepared = (
        train.select("series_id", "ts", *features, label.alias(LABEL_COL))
        .repartition(parts, "series_id", "ts")
        .sortWithinPartitions(*similar, "series_id", "ts")
    )
    assembled = VectorAssembler(inputCols=list(features), outputCol=VECTOR_COL).transform(prepared)
    forest = RandomForestRegressor(
        featuresCol=VECTOR_COL,
        labelCol=LABEL_COL,
        predictionCol=RAW_PREDICTION_COL,
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        featureSubsetStrategy=params.feature_subset,
        seed=params.seed,
        maxMemoryInMB=params.max_memory_mb or histogram_memory_mb(train.sparkSession),
        cacheNodeIds=True,
    )
    return forest.fit(assembled)


def _forest_output(rows: DataFrame, forest: RandomForestRegressionModel, names: Sequence[str]) -> DataFrame:
    """Adds the mean of all trees for the features in the columns ``names``."""
    assembled = VectorAssembler(inputCols=list(names), outputCol=VECTOR_COL).transform(rows)
    return forest.setFeaturesCol(VECTOR_COL).setPredictionCol(RAW_PREDICTION_COL).transform(assembled)


def predict(
    df: DataFrame, bundle: Bundle, out_col: str = "predicted", *, invert_target: bool = True
) -> DataFrame:
    """Adds ``out_col``: the forest's output for the scaled features, mapped back to price units.

    With ``invert_target=False`` it is the forest's own output, on the scale it was trained on.
    Rows with a NULL feature get a NULL prediction.  Inference runs inside the JVM.
    """
    features = list(bundle.features)
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    scaled = [
        F.when(complete, c).otherwise(F.lit(0.0)).alias(f"_s_{f}")
        for f, c in zip(features, scaled_columns(bundle.scaler, features))
    ]
    staged = df.withColumn("_complete", complete).select("*", *scaled)
    names = [f"_s_{f}" for f in features]
    if bundle.cells is None:
        scored = _forest_output(staged, bundle.forest, names)
    else:
        placed = with_cells(staged, names, bundle.cells.edges, bundle.cells.bins, CELL_COL)
        scored = placed.join(F.broadcast(bundle.cells.values), CELL_COL, "left").drop(CELL_COL)
    raw = F.col(RAW_PREDICTION_COL)
    value = signed_exp(raw) if bundle.target_transform and invert_target else raw
    return scored.withColumn(out_col, F.when(F.col("_complete"), value)).drop(
        VECTOR_COL, RAW_PREDICTION_COL, "_complete", *names
    )


def label_expr(target: str, target_transform: bool) -> Column:
    return signed_log(target) if target_transform else F.col(target)


def importance_table(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """``feature, position, importance`` in the model's feature order; all 0 if no split was made."""
    values = list(bundle.forest.featureImportances.toArray())
    total = sum(values)
    shares = [v / total if total > 0 else 0.0 for v in values]
    rows = [(f, i, float(s)) for i, (f, s) in enumerate(zip(bundle.features, shares))]
    return spark.createDataFrame(rows, "feature string, position int, importance double")


def _save_cells(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Saves the forest's output by cell beside the saved forest, unless its thresholds make too many cells."""
    split = F.col("nodeData.split")
    found = (
        spark.read.parquet(f"{path}/forest/data")
        .where(split["featureIndex"] >= 0)
        .groupBy(split["featureIndex"].alias("position"))
        .agg(F.array_sort(F.collect_set(split["leftCategoriesOrThreshold"][0])).alias("edges"))
    )
    asked = {r["position"]: r["edges"] for r in found.collect()}
    edges = [asked.get(i) or [0.0] for i in range(len(bundle.features))]
    bins = 1 + max(map(len, edges))
    if bins ** len(edges) > MOST_CELLS or not np.isfinite(np.concatenate(edges)).all():
        return
    # A threshold belongs to the range below it; beyond the last one, any larger number will do.
    inside = [[*e, *[np.nextafter(e[-1], np.inf).item()] * (bins - len(e))] for e in edges]
    names = [f"_at_{i}" for i in range(len(edges))]
    bin_of = [F.floor(F.col(CELL_COL) / bins**i) % bins for i in reversed(range(len(edges)))]
    places = [F.element_at(F.array(*map(F.lit, v)), (b + 1).cast("int")).alias(n) for v, b, n in zip(inside, bin_of, names, strict=True)]
    cells = spark.range(bins ** len(edges)).select(F.col("id").cast("int").alias(CELL_COL)).select(CELL_COL, *places)
    _forest_output(cells, bundle.forest, names).select(CELL_COL, RAW_PREDICTION_COL).write.mode("overwrite").parquet(f"{path}/cells")
    spark.createDataFrame(list(enumerate(edges)), "position int, edges array<double>").coalesce(1).write.mode("overwrite").parquet(f"{path}/edges")


def _load_cells(spark: SparkSession, path: str) -> CellValues | None:
    if not exists(spark, f"{path}/edges"):
        return None
    rows = sorted(spark.read.parquet(f"{path}/edges").collect(), key=lambda r: r["position"])
    values = spark.read.schema(f"{CELL_COL} int, {RAW_PREDICTION_COL} double").parquet(f"{path}/cells")
    return CellValues(tuple(np.array(r["edges"]) for r in rows), values)


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> Bundle:
    """Saves the forest, scaler statistics and metadata under ``path``.

    Returns the bundle, with its values by cell if it was trained on more rows than a forest may have cells.
    """
    bundle.forest.write().overwrite().save(f"{path}/forest")
    if bundle.scaler is not None:
        s = bundle.scaler
        rows = [(f, i, s.n_train, m, sc) for i, (f, m, sc) in enumerate(zip(s.features, s.means, s.scales))]
        spark.createDataFrame(
            rows, "feature string, position int, n_train bigint, mean double, scale double"
        ).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
    meta = [(list(bundle.features), bundle.target_transform, bundle.scaler is not None)]
    spark.createDataFrame(
        meta, "features array<string>, target_transform boolean, has_scaler boolean"
    ).coalesce(1).write.mode("overwrite").json(f"{path}/meta")
    if bundle.scaler is not None and bundle.scaler.n_train > MOST_CELLS:
        _save_cells(spark, bundle, path)
    return replace(bundle, cells=_load_cells(spark, path))


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Loads a bundle saved by :func:`save_bundle`; raises :class:`BundleNotFoundError` if none."""
    try:
        meta = spark.read.schema(
            "features array<string>, target_transform boolean, has_scaler boolean"
        ).json(f"{path}/meta").collect()
    except AnalysisException as exc:
        raise BundleNotFoundError(f"no saved model bundle at {path}") from exc
    if not meta:
        raise BundleNotFoundError(f"no saved model bundle at {path}")
    features = tuple(meta[0]["features"])
    scaler = None
    if meta[0]["has_scaler"]:
        rows = sorted(spark.read.parquet(f"{path}/scaler").collect(), key=lambda r: r["position"])
        scaler = ScalerStats(
            features=tuple(r["feature"] for r in rows),
            means=tuple(float(r["mean"]) for r in rows),
            scales=tuple(float(r["scale"]) for r in rows),
            n_train=int(rows[0]["n_train"]) if rows else 0,
        )
    forest = RandomForestRegressionModel.load(f"{path}/forest")
    transform = bool(meta[0]["target_transform"])
    return Bundle(forest=forest, scaler=scaler, features=features, target_transform=transform, cells=_load_cells(spark, path))
