"""Training, evaluation, attribution and recursive forecasting of daily revenue
and cost of goods.

The job builds the daily feature table, drops the warm-up year, and fits per
target two hybrid models (ridge trend + boosted trees on its residuals): one
with tuned tree settings, one with a fixed preset. Settings are tuned by a
seeded random search scored on the last fifth of the training rows; both
hybrids are cross-validated on three expanding time folds and weighted by
inverse cross-validation error; their log-space blend is scored on the
18-month holdout and rolled forward day by day to the forecast horizon.

The model table is written to the session's checkpoint folder once and reused
by every fit, so executor loss never recomputes the feature plan. Independent
fits (search trials, folds, final models) run concurrently from a thread pool,
which Spark schedules as parallel jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.operators.boosting import Forest, TreeSettings, fit_forest, forest_prediction
from shopcast.operators.history import next_row_history
from shopcast.operators.metrics import ensemble_weights, log_target, regression_metrics
from shopcast.operators.models import (PRESET_A, PRESET_B, TREND_COLUMNS, HybridModel,
                                       HybridRegressor, assemble, fit_trend,
                                       trend_coefficients_table)
from shopcast.operators.recursion import horizon_days, mean_of_last, recursive_forecast
from shopcast.operators.splits import (FORECAST_CUTOFF, HOLDOUT_END, HOLDOUT_START,
                                       expanding_folds, history_before, seeded_sample)
from shopcast.plans.features import (SIDE_TABLES, build_features, daily_line_revenue_by_segment,
                                     day_features, feature_columns, segment_days, segment_history, side_days)
from shopcast.session import job_folder
from shopcast.sources.tables import files_version, load_tables, write_forecast, write_report

DATE = "sale_date"
TARGETS = ("revenue", "cogs")
MODELS = ("hybrid_a", "hybrid_b")
REPORT_NAMES = {"revenue": "Revenue", "cogs": "COGS"}
HORIZON_END = dt.date(2024, 7, 1)
WARMUP_ROWS = 365
#: Rows before the holdout that the models need at least.
MIN_TRAINING_ROWS = 100


@dataclass(frozen=True)
class SearchSpace:
    """Ranges of the tree-setting search; log-scale ranges are sampled
    uniformly in the logarithm."""
    n_trees: tuple[int, int] = (400, 2000)
    learning_rate: tuple[float, float] = (0.005, 0.1)
    max_depth: tuple[int, int] = (3, 10)
    num_leaves: tuple[int, int] = (20, 127)
    min_rows_per_leaf: tuple[int, int] = (10, 80)
    column_fraction: tuple[float, float] = (0.4, 1.0)
    row_fraction: tuple[float, float] = (0.4, 1.0)
    l1: tuple[float, float] = (1e-4, 10.0)
    l2: tuple[float, float] = (1e-4, 10.0)

    def draw(self, rng: np.random.Generator) -> TreeSettings:
        def log_uniform(lo, hi):
            return float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
        return TreeSettings(
            n_trees=int(rng.integers(self.n_trees[0], self.n_trees[1] + 1)),
            learning_rate=log_uniform(*self.learning_rate),
            max_depth=int(rng.integers(self.max_depth[0], self.max_depth[1] + 1)),
            num_leaves=int(rng.integers(self.num_leaves[0], self.num_leaves[1] + 1)),
            min_rows_per_leaf=int(rng.integers(self.min_rows_per_leaf[0],
                                               self.min_rows_per_leaf[1] + 1)),
            column_fraction=float(rng.uniform(*self.column_fraction)),
            row_fraction=float(rng.uniform(*self.row_fraction)),
            l1=log_uniform(*self.l1), l2=log_uniform(*self.l2))


@dataclass(frozen=True)
class ForecastConfig:
    targets: tuple[str, ...] = TARGETS
    cutoff: dt.date = FORECAST_CUTOFF
    holdout_start: dt.date = HOLDOUT_START
    holdout_end: dt.date = HOLDOUT_END
    horizon_end: dt.date = HORIZON_END
    warmup_rows: int = WARMUP_ROWS
    trials: int = 50
    search_fraction: float = 0.8
    patience: int = 50
    folds: int = 3
    alpha: float = 500.0
    residual_clip: float = 5.0
    seed: int = 42
    parallelism: int | None = None
    attribution_rows: int = 300
    top_features: int = 25
    space: SearchSpace = SearchSpace()
    presets: tuple[TreeSettings, TreeSettings] = (PRESET_A, PRESET_B)
    tune: bool = True


# --------------------------------------------------------------------------
# Model table
# --------------------------------------------------------------------------

def label_col(target: str) -> str:
    return f"y_{target}"


def model_table(features: DataFrame, targets: Sequence[str], keys: Sequence[str] = (),
                date: str = DATE, warmup_rows: int = WARMUP_ROWS,
                same_day: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Warm-up rows dropped, numeric features with NULL as 0, log labels,
    and the assembled ``features`` vector. Returns the table and the feature
    names (chosen before the labels exist, so labels never leak in).

    ``same_day`` names raw columns of the series that are only known once the
    day is over; like the targets they are never model inputs.
    """
    cols = feature_columns(features, exclude=[*targets, *keys, date, *same_day])
    w = Window.partitionBy(*keys).orderBy(date)
    positioned = features.withColumn("_row", F.row_number().over(w))
    kept = positioned.where(F.col("_row") > warmup_rows).drop("_row")
    filled = kept.select(*keys, date, *targets,
                         *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    labelled = filled.select("*", *[F.coalesce(log_target(F.col(t)), F.lit(0.0)).alias(label_col(t))
                                    for t in targets])
    return assemble(labelled, cols, "features"), cols


_TABLE_IDS = iter(range(10 ** 9))
_TABLE_IDS_LOCK = threading.Lock()


def persist(df: DataFrame, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table under ``folder`` and read it back.

    The folder lives in the session's shared checkpoint root, so the table
    survives the loss of any executor and cuts the lineage: later stages
    never recompute the plan that produced it.
    """
    with _TABLE_IDS_LOCK:
        path = f"{folder}/tables/{name}-{next(_TABLE_IDS):05d}"
    if partitions:
        df = df.repartition(partitions)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# --------------------------------------------------------------------------
# Search
# --------------------------------------------------------------------------

def search_trees(train: DataFrame, target: str, config: ForecastConfig) -> pd.DataFrame:
    """Seeded random search of tree settings on the log label of ``target``.

    The first ``search_fraction`` of the training rows by date fit, the rest
    score; training stops after ``patience`` rounds without a better score.
    Trials run concurrently, each in one task.
    """
    rng = np.random.default_rng([config.seed, config.targets.index(target)])
    trials = [config.space.draw(rng) for _ in range(config.trials)]

    def run(settings: TreeSettings) -> float:
        return fit_forest(train, label_col(target), settings, DATE, fraction=config.search_fraction,
                          patience=config.patience, seed=config.seed, refit=False)[1]

    scores = concurrently(run, trials, train.sparkSession, config.parallelism)
    table = pd.DataFrame([{"target": target, "trial": i, **asdict(settings), "log_rmse": score}
                          for i, (settings, score) in enumerate(zip(trials, scores))])
    table["is_best"] = table.index == table["log_rmse"].fillna(np.inf).argmin()
    return table


def concurrently(run, items: Sequence, spark: SparkSession, workers: int | None = None) -> list:
    """``run`` of each item, as many at once as the session has task slots."""
    workers = workers or spark.sparkContext.defaultParallelism
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(run, items))


SEARCH_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("trial", T.IntegerType()),
    T.StructField("n_trees", T.IntegerType()), T.StructField("learning_rate", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()), T.StructField("num_leaves", T.IntegerType()),
    T.StructField("min_rows_per_leaf", T.IntegerType()),
    T.StructField("column_fraction", T.DoubleType()), T.StructField("row_fraction", T.DoubleType()),
    T.StructField("l1", T.DoubleType()), T.StructField("l2", T.DoubleType()),
    T.StructField("log_rmse", T.DoubleType()), T.StructField("is_best", T.BooleanType())])


def best_settings(search: pd.DataFrame) -> TreeSettings:
    row = search[search["is_best"]].iloc[0]
    return TreeSettings(n_trees=int(row.n_trees), learning_rate=float(row.learning_rate),
                        max_depth=int(row.max_depth), num_leaves=int(row.num_leaves),
                        min_rows_per_leaf=int(row.min_rows_per_leaf),
                        column_fraction=float(row.column_fraction),
                        row_fraction=float(row.row_fraction), l1=float(row.l1), l2=float(row.l2))


# --------------------------------------------------------------------------
# The run: every stage computed once and shared
# --------------------------------------------------------------------------

class ForecastRun:
    """One training and forecasting run over one folder of tables.

    Stages are computed on first use and kept, so queries that need the
    same fitted models share them. ``keys`` makes it a many-series run: one
    pooled model over every series, each series forecast on its own.
    """

    def __init__(self, spark: SparkSession, series: DataFrame, tables: dict[str, DataFrame],
                 config: ForecastConfig, keys: Sequence[str] = (), name: str = "forecast"):
        self.spark = spark
        self.folder = job_folder(spark, name)
        self.series = persist(history_before(series, DATE, config.cutoff), self.folder, "series")
        self.tables = tables
        self.config = config
        self.keys = list(keys)
        self._lock = threading.RLock()
        self._cache: dict[str, object] = {}

    def _once(self, key: str, build):
        with self._lock:
            if key not in self._cache:
                self._cache[key] = build()
            return self._cache[key]

    # -- data ---------------------------------------------------------------
    def reduced_sides(self) -> dict[str, DataFrame]:
        return side_days(self.tables)

    def sides(self) -> dict[str, DataFrame]:
        """The side tables reduced to their days, written once, with promotions and shipments. The
        features of every date start from these few rows instead of reading the tables anew."""
        def build():
            found = self.reduced_sides()
            written = concurrently(lambda name: persist(found[name], self.folder, name), list(found), self.spark,
                                   self.config.parallelism)
            return {name: self.tables[name] for name in ("promos", "shipments")} | dict(zip(found, written))
        return self._once("sides", build)

    def build_features(self, series: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
        return build_features(self.spark, series, sides, self.config.targets, self.keys)

    def features(self) -> DataFrame:
        """The feature table of the series with the side tables whole."""
        return self._once("features", lambda: persist(
            self.build_features(self.series, self.sides()), self.folder, "features"))

    def _model_table(self, features: DataFrame, name: str) -> tuple[DataFrame, list[str]]:
        table, cols = model_table(features, self.config.targets, self.keys,
                                  warmup_rows=self.config.warmup_rows, same_day=self.series.columns)
        return persist(table, self.folder, name), cols

    def matrix(self) -> DataFrame:
        """The model table of ``features``."""
        return self._once("matrix", lambda: self._model_table(self.features(), "matrix")[0])

    def _known_at(self, day: dt.date) -> tuple[DataFrame, list[str]]:
        """The model table as it could be built on ``day``, from earlier rows only."""
        return self._once(f"table:{day}", lambda: self._model_table(self.build_features(
            self.series.where(F.col(DATE) < F.lit(day)), tables_as_of(self.sides(), day)), f"model-table-{day}"))

    def table(self) -> DataFrame:
        return self._known_at(self.config.cutoff)[0]

    def feature_names(self) -> list[str]:
        return self._known_at(self.config.cutoff)[1]

    def can_learn(self) -> bool:
        """Whether the history is long enough to fit and check the models."""
        return self._once("can_learn", lambda: self.training_rows().count() >= MIN_TRAINING_ROWS)

    def holdout(self) -> F.Column:
        return F.col(DATE).between(F.lit(self.config.holdout_start), F.lit(self.config.holdout_end))

    def training_rows(self) -> DataFrame:
        """Rows before the holdout, with features as they were known at its start."""
        return self._known_at(self.config.holdout_start)[0]

    def holdout_rows(self) -> DataFrame:
        return self._once("holdout", lambda: persist(self.table().where(self.holdout()),
                                                     self.folder, "holdout-rows"))

    # -- models -------------------------------------------------------------
    def estimator(self, target: str, model: str) -> HybridRegressor:
        if model == "hybrid_a":
            settings = self.tuned(target) if self.config.tune else self.config.presets[0]
        else:
            settings = self.config.presets[1]
        return HybridRegressor(TREND_COLUMNS, "features", label_col(target), settings, DATE,
                               self.config.alpha, self.config.residual_clip, self.config.seed)

    def search(self, target: str) -> pd.DataFrame:
        return self._once(f"search:{target}",
                          lambda: search_trees(self.training_rows(), target, self.config))

    def search_table(self) -> DataFrame:
        frames = [self.search(t) for t in self.config.targets]
        pdf = pd.concat(frames, ignore_index=True)[[f.name for f in SEARCH_SCHEMA.fields]]
        return self.spark.createDataFrame(pdf, SEARCH_SCHEMA)

    def tuned(self, target: str) -> TreeSettings:
        return best_settings(self.search(target))

    def write_best_settings(self) -> str:
        path = f"{self.folder}/best_settings"
        best = self.search_table().where("is_best").drop("is_best", "trial", "log_rmse")
        write_report(best, path, "json")
        return path

    def _models(self, rows: DataFrame) -> dict[tuple[str, str], HybridModel]:
        cells = [(self.estimator(t, m), t, m) for t in self.config.targets for m in MODELS]
        fits = concurrently(lambda cell: cell[0].fit(rows), cells, self.spark, self.config.parallelism)
        return {(t, m): fit for (_, t, m), fit in zip(cells, fits)}

    def fitted(self, target: str, model: str) -> HybridModel:
        """The model fitted without the holdout days."""
        return self._once("fits", lambda: self._models(self.training_rows()))[(target, model)]

    def refitted(self, target: str, model: str) -> HybridModel:
        """The model fitted on all days before the cutoff, for the forecast beyond it."""
        return self._once("refits", lambda: self._models(self.table()))[(target, model)]

    def trend_fits(self):
        """The ridge trend of each target on all rows outside the holdout."""
        return self._once("trends", lambda: {
            t: fit_trend(self.matrix().where(~self.holdout()), TREND_COLUMNS, label_col(t), self.config.alpha)
            for t in self.config.targets})

    # -- cross-validation ---------------------------------------------------
    def cross_validation(self) -> DataFrame:
        """Per target, model and fold the test log-RMSE, plus the mean per
        (target, model) with fold NULL; out-of-fold predictions are written
        to ``folder/oof``."""
        def build():
            folds = persist(expanding_folds(self.table(), DATE, self.config.folds, self.keys),
                            self.folder, "folds")
            # Estimators (and the search they may need) are settled here, so
            # the concurrent fits below only fit, predict and score.
            estimators = {(t, m): self.estimator(t, m) for t in self.config.targets
                          for m in MODELS}
            cells = [(t, m, k) for t in self.config.targets for m in MODELS
                     for k in range(self.config.folds)]

            def score(cell):
                target, model, fold = cell
                label = label_col(target)
                train = folds.where((F.col("fold") == fold) & (F.col("role") == "train"))
                test = folds.where((F.col("fold") == fold) & (F.col("role") == "test"))
                fitted = estimators[(target, model)].fit(train)
                pred = fitted.transform(test).select(
                    *self.keys, DATE, F.lit(target).alias("target"),
                    F.lit(model).alias("model"), F.lit(fold).alias("fold"),
                    F.col(label).alias("label"),
                    F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"))
                pred = persist(pred, self.folder, f"oof-{target}-{model}-{fold}", 1)
                err = F.col("label") - F.col("prediction")
                return pred, float(pred.agg(F.sqrt(F.avg(err * err))).collect()[0][0])

            results = dict(zip(cells, concurrently(score, cells, self.spark, self.config.parallelism)))
            rows, oof = [], None
            for target in self.config.targets:
                for model in MODELS:
                    scores = []
                    for fold in range(self.config.folds):
                        pred, value = results[(target, model, fold)]
                        scores.append(value)
                        rows.append((target, model, fold, value))
                        oof = pred if oof is None else oof.unionByName(pred)
                    rows.append((target, model, None, float(np.mean(scores))))
            if oof is not None:
                oof.write.mode("overwrite").parquet(f"{self.folder}/oof")
            return self.spark.createDataFrame(
                rows, "target string, model string, fold int, log_rmse double")
        return self._once("cv", build)

    def weights(self) -> DataFrame:
        means = self.cross_validation().where(F.col("fold").isNull())
        return ensemble_weights(means).select("target", "model", F.col("log_rmse").alias("cv_log_rmse"), "weight")

    def weight_map(self) -> dict[tuple[str, str], float]:
        return self._once("weights", lambda: {(r.target, r.model): float(r.weight)
                                              for r in self.weights().collect()})

    # -- evaluation ---------------------------------------------------------
    def blended(self, rows: DataFrame) -> DataFrame:
        """Ensemble prediction per row and target, raw scale, at least 0."""
        w = self.weight_map()
        out = rows
        for target in self.config.targets:
            log_pred = F.lit(0.0)
            for model in MODELS:
                col = f"_{target}_{model}"
                out = (self.fitted(target, model).transform(out)
                       .withColumnRenamed("prediction", col))
                log_pred = log_pred + F.lit(w[(target, model)]) * F.col(col)
            out = out.withColumn(f"pred_{target}", F.expm1(F.greatest(log_pred, F.lit(0.0))))
        return out

    def validation_series(self) -> DataFrame:
        def build():
            scored = self.blended(self.holdout_rows())
            parts = F.array(*[F.struct(F.lit(REPORT_NAMES.get(t, t)).alias("target"),
                                       F.col(t).cast("double").alias("actual"),
                                       F.col(f"pred_{t}").alias("predicted"))
                              for t in self.config.targets])
            return persist(scored.select(*self.keys, DATE, F.explode(parts).alias("p"))
                           .select(*self.keys, DATE, "p.*"), self.folder, "validation")
        return self._once("validation", build)

    def holdout_metrics(self) -> DataFrame:
        metrics = regression_metrics(self.validation_series(), "actual", "predicted", ["target"])
        return metrics.select("target", "mae", "rmse", "r2")

    # -- attribution --------------------------------------------------------
    def attribution(self) -> DataFrame:
        """Mean absolute Shapley value per feature of each fitted residual
        tree model over a seeded sample of holdout days; top features ranked."""
        def build():
            names = self.feature_names()
            sample = seeded_sample(self.holdout_rows(), self.config.attribution_rows,
                                   self.config.seed, [*self.keys, DATE]).select(*names)
            parts = None
            for target in self.config.targets:
                for model in MODELS:
                    part = shap_means(sample, names, self.fitted(target, model).trees, target, model)
                    parts = part if parts is None else parts.unionByName(part)
            w = Window.partitionBy("target", "model").orderBy(F.desc("mean_abs_shap"),
                                                              F.asc("feature"))
            ranked = parts.withColumn("rank", F.row_number().over(w))
            return persist(ranked.where(F.col("rank") <= self.config.top_features),
                           self.folder, "attribution")
        return self._once("attribution", build)

    # -- forecast -----------------------------------------------------------
    def horizon_features(self) -> DataFrame:
        """Per-day features of the horizon days, built over history and
        horizon together (carried-forward values continue across the
        cutoff), holidays seen causally and side tables as known at the cutoff."""
        return self._once("horizon_features", lambda: self._future_day_features(
            self.series, tables_as_of(self.sides(), self.config.cutoff), self.config.cutoff,
            self.config.horizon_end, "horizon-features"))

    def future_features(self, dates: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
        """Features of days to come, by date and any of the keys."""
        return day_features(self.spark, dates, sides, DATE, causal_holidays=True)

    def _future_day_features(self, history: DataFrame, sides: dict[str, DataFrame],
                             start: dt.date, end: dt.date, name: str) -> DataFrame:
        history_dates = history.select(DATE).distinct()
        horizon = horizon_days(history, [], DATE, start, end)
        dates = persist(history_dates.unionByName(horizon).distinct(), self.folder,
                        f"{name}-dates", 1)
        feats = self.future_features(dates, sides)
        return persist(feats.where(F.col(DATE) >= F.lit(start)), self.folder, name)

    def _recursive(self, history: DataFrame, day_feats: DataFrame, start: dt.date,
                   end: dt.date, name: str, fitted) -> DataFrame:
        """Day-by-day ensemble forecast of every series from ``start`` to
        ``end`` with the models that ``fitted`` gives, each day's forecast
        feeding the next day's history."""
        targets = list(self.config.targets)
        names = self.feature_names()
        models = {(t, m): scorer(fitted(t, m), names) for t in targets for m in MODELS}
        weights = self.weight_map()
        by = [*(k for k in self.keys if k in day_feats.columns), DATE]
        horizon = day_feats.select(*by, *[c for c in names if c in day_feats.columns])
        if self.keys:
            horizon = horizon_days(history, self.keys, DATE, start, end).join(horizon, by)
        key_dummies = [c for c in names if c.startswith("series_")]
        predictor = ensemble_predictor(targets, names, models, weights, key_dummies, self.keys)
        out = recursive_forecast(history.select(*self.keys, DATE, *targets), horizon,
                                 predictor, targets, DATE, self.keys)
        return persist(out, self.folder, name)

    def forecast(self) -> DataFrame:
        """The day-by-day forecast beyond the cutoff. A history too short to fit the models
        is continued with the mean of its last seven rows, or with zeros if it has none."""
        start, end = self.config.cutoff, self.config.horizon_end

        def build():
            if self.can_learn():
                return self._recursive(self.series, self.horizon_features(), start, end, "forecast", self.refitted)
            return persist(recursive_forecast(
                self.series.select(*self.keys, DATE, *self.config.targets),
                horizon_days(self.series, self.keys, DATE, start, end),
                mean_of_last(7, self.config.targets), self.config.targets, DATE, self.keys), self.folder, "forecast")
        return self._once("forecast", build)

    def holdout_recursion(self) -> DataFrame:
        """The holdout window forecast day by day as of its first day: the
        history before it, side tables as they stood then, and the models
        fitted without it, so the score is the one the horizon forecast would
        earn, not the flatter one-step score that sees every actual lag."""
        def build():
            start, end = self.config.holdout_start, self.config.holdout_end
            history = self.series.where(F.col(DATE) < F.lit(start))
            feats = self._future_day_features(history, tables_as_of(self.sides(), start),
                                              start, end, "holdout-day-features")
            return self._recursive(history, feats, start, end, "holdout-recursion", self.fitted)
        return self._once("holdout_recursion", build)

    def recursive_validation_series(self) -> DataFrame:
        """Actual and recursively forecast value per holdout day and target."""
        targets = self.config.targets
        actual = self.series.select(*self.keys, DATE, *[F.col(t).alias(f"_actual_{t}")
                                                        for t in targets])
        joined = self.holdout_recursion().join(actual, [*self.keys, DATE])
        parts = F.array(*[F.struct(F.lit(REPORT_NAMES.get(t, t)).alias("target"),
                                   F.col(f"_actual_{t}").cast("double").alias("actual"),
                                   F.col(t).alias("predicted"))
                          for t in targets])
        return joined.select(*self.keys, DATE, F.explode(parts).alias("p")).select(
            *self.keys, DATE, "p.*")


# Event date of each side table: a row is known from that day on. The
# promotion calendar is planned ahead, so it is known in full.
KNOWN_FROM = {"site_traffic": "traffic_date", "stock_snapshots": "snapshot_date",
              "product_reviews": "review_date", "shipments": "ship_date",
              "return_lines": "return_date"}


def tables_as_of(tables: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """The side tables, whole or reduced to their days, as they stood before ``day``: rows
    dated on or after it are dropped and deliveries not made by then are unknown."""
    out = dict(tables)
    for name, table in tables.items():
        for col in set(KNOWN_FROM.values()).intersection(table.columns):
            out[name] = table.where(F.col(col) < F.lit(day))
    out["shipments"] = out["shipments"].withColumn(
        "delivery_date", F.when(F.col("delivery_date") < F.lit(day), F.col("delivery_date")))
    return out


def shap_means(sample: DataFrame, names: list[str], forest: Forest, target: str,
               model: str) -> DataFrame:
    """Mean |SHAP| per feature over ``sample``, computed per partition on the
    executors (the tree arrays travel with the function) and averaged by a
    grouped aggregate."""
    n = len(names)

    def attribute(batches):
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            totals = np.abs(forest.shapley(x)).sum(axis=0)
            yield pd.DataFrame({"feature": names, "abs_sum": totals,
                                "rows": np.full(n, len(x), dtype=np.int64)})

    partial = sample.mapInPandas(attribute, "feature string, abs_sum double, rows long")
    means = partial.groupBy("feature").agg((F.sum("abs_sum") / F.sum("rows")).alias("mean_abs_shap"))
    return means.select(F.lit(target).alias("target"), F.lit(model).alias("model"),
                        "feature", "mean_abs_shap", F.lit(forest.expected()).alias("expected_value"))


def series_indicator(name: object) -> str:
    """Column name of the 0/1 indicator of one series key value."""
    return "series_" + re.sub(r"[^0-9A-Za-z]", "_", str(name))


@dataclass
class RowScorer:
    """A fitted hybrid as plain arrays: trend coefficients over feature
    positions and the residual trees."""
    trend_index: np.ndarray
    trend_coef: np.ndarray
    intercept: float
    trees: Forest
    residual_clip: float

    def predict(self, x: np.ndarray) -> float:
        trend = self.intercept + float(np.dot(self.trend_coef, x[self.trend_index]))
        tree = float(self.trees.predict(x[None])[0])
        return trend + min(max(tree, -self.residual_clip), self.residual_clip)


def scorer(model: HybridModel, names: list[str]) -> RowScorer:
    index = np.array([names.index(c) for c in model.trend.columns], dtype=np.int64)
    return RowScorer(index, model.trend.coefficients, model.trend.intercept,
                     model.trees, model.residual_clip)


def ensemble_predictor(targets: list[str], names: list[str],
                       models: dict[tuple[str, str], RowScorer],
                       weights: dict[tuple[str, str], float], key_dummies: list[str],
                       keys: list[str]):
    """Next-day prediction of every target from its history and the day's
    precomputed features: the weighted log-space blend of both hybrids."""
    def predict(hist: dict[str, np.ndarray], row: pd.Series) -> dict[str, float]:
        values = next_row_history(hist, targets)
        x = np.zeros(len(names))
        for i, c in enumerate(names):
            v = values.get(c, row.get(c, 0.0))
            if c in key_dummies:
                v = 1.0 if c == series_indicator(row[keys[0]]) else 0.0
            x[i] = 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
        out = {}
        for t in targets:
            s = sum(weights[(t, m)] * models[(t, m)].predict(x) for m in MODELS)
            out[t] = float(math.expm1(max(s, 0.0)))
        return out
    return predict


# --------------------------------------------------------------------------
# Runs shared across queries of one session
# --------------------------------------------------------------------------

_RUNS: dict[tuple, ForecastRun] = {}
_RUNS_LOCK = threading.Lock()


def company_run(spark: SparkSession, folder: str,
                config: ForecastConfig | None = None) -> ForecastRun:
    """The company-wide run over ``folder``, shared by the queries of a session
    until the tables change."""
    config = config or ForecastConfig()
    names = ["daily_totals", *SIDE_TABLES]
    key = (spark.sparkContext.applicationId, files_version(spark, folder, names), config, "company")
    with _RUNS_LOCK:
        if key not in _RUNS:
            tables = load_tables(spark, folder, names)
            _RUNS[key] = ForecastRun(spark, tables["daily_totals"], tables, config)
        return _RUNS[key]


def segment_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net line revenue and cost per product segment, as a series table."""
    t = load_tables(spark, folder, ["order_lines", "shop_orders", "products"])
    daily = daily_line_revenue_by_segment(t["order_lines"], t["shop_orders"], t["products"])
    return daily.select(F.col("segment"), F.col("order_date").alias(DATE),
                        F.col("net_revenue").cast("double").alias("revenue"),
                        F.col("cost").cast("double").alias("cogs"))


def segment_run(spark: SparkSession, folder: str,
                config: ForecastConfig | None = None) -> ForecastRun:
    """A pooled many-series run: one model over every segment's daily revenue,
    each segment forecast from its own history.

    It has fixed tree settings, whatever its size: the leaf-limited and the
    depth-limited preset form the ensemble, weighted by cross-validation.
    """
    config = config or ForecastConfig(targets=("revenue",), tune=False)
    names = [*SIDE_TABLES, "order_lines", "shop_orders", "products"]
    key = (spark.sparkContext.applicationId, files_version(spark, folder, names), config, "segment")
    with _RUNS_LOCK:
        if key not in _RUNS:
            tables = load_tables(spark, folder, [*SIDE_TABLES, "products"])
            series = segment_series(spark, folder)
            _RUNS[key] = SegmentRun(spark, series, tables, config, ["segment"], "segment-forecast")
        return _RUNS[key]


class SegmentRun(ForecastRun):
    """A many-series run over product segments. Each gets an indicator column, so that the
    pooled trend and trees can learn its level, and the returns, reviews and stock of its
    own products in place of the company's."""

    def reduced_sides(self) -> dict[str, DataFrame]:
        return super().reduced_sides() | segment_days(*[self.tables[name] for name in (
            "products", "return_lines", "product_reviews", "stock_snapshots")])

    def build_features(self, series: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
        names = self._once("names", lambda: [r[0] for r in self.series.select(self.keys[0]).distinct()
                                             .orderBy(self.keys[0]).collect()])
        dummies = [F.when(F.col(self.keys[0]) == n, 1.0).otherwise(0.0)
                   .alias(series_indicator(n)) for n in names]
        return self.with_own_sides(super().build_features(series, sides), series, sides).select("*", *dummies)

    def future_features(self, dates: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
        return self.with_own_sides(super().future_features(dates, sides), dates, sides)

    def with_own_sides(self, features: DataFrame, dates: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
        """``features`` (by segment and date, or by date) with each segment's own side features."""
        own = segment_history(dates, sides)
        by = [c for c in ("segment", DATE) if c in features.columns]
        return features.drop(*[c for c in own.columns if c not in by]).join(own, by)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def model_input_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    run = company_run(spark, folder)
    return run.matrix().drop("features")


def fit_trend_ridge_job(spark: SparkSession, folder: str) -> DataFrame:
    run = company_run(spark, folder)
    return trend_coefficients_table(spark, run.trend_fits())


def fit_boosted_trees_job(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees with the tuned settings on each log target: their
    settings, rounds and training error."""
    run = company_run(spark, folder)
    train = run.training_rows()
    rows = []
    for target in run.config.targets:
        settings = run.tuned(target)
        forest, _ = fit_forest(train, label_col(target), settings, DATE, seed=run.config.seed)
        err = F.col(label_col(target)) - forest_prediction(train, forest)
        rows.append((target, json.dumps(asdict(settings)), len(forest.trees),
                     train.agg(F.sqrt(F.avg(err * err))).first()[0],
                     sum(len(tree.feature) for tree in forest.trees)))
    return spark.createDataFrame(rows, "target string, settings string, rounds int, "
                                       "train_log_rmse double, total_nodes int")


def hybrid_trend_tree_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both hybrids per target: training and holdout log-RMSE of each."""
    run = company_run(spark, folder)
    rows = []
    for target in run.config.targets:
        label = label_col(target)
        for model in MODELS:
            fitted = run.fitted(target, model)
            scores = []
            for part in (run.training_rows(), run.holdout_rows()):
                err = F.col(label) - F.greatest(F.col("prediction"), F.lit(0.0))
                scores.append(fitted.transform(part).agg(F.sqrt(F.avg(err * err))).collect()[0][0])
            rows.append((target, model, json.dumps(asdict(run.estimator(target, model).settings)),
                         float(scores[0]), float(scores[1])))
    return spark.createDataFrame(rows, "target string, model string, settings string, "
                                       "train_log_rmse double, holdout_log_rmse double")


def time_series_cross_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    return company_run(spark, folder).cross_validation()


def tree_hyperparameter_search_job(spark: SparkSession, folder: str) -> DataFrame:
    run = company_run(spark, folder)
    run.write_best_settings()
    return run.search_table()


def forecast_model_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """The trained ensemble: per target and model, its settings, mean
    cross-validation error and weight."""
    run = company_run(spark, folder)
    run.write_best_settings()
    settings = spark.createDataFrame(
        [(t, m, json.dumps(asdict(run.estimator(t, m).settings)))
         for t in run.config.targets for m in MODELS], "target string, model string, settings string")
    for t in run.config.targets:
        for m in MODELS:
            run.fitted(t, m)
    return run.weights().join(settings, ["target", "model"])


def validation_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return company_run(spark, folder).validation_series().select(DATE, "target", "actual",
                                                                 "predicted")


def holdout_metrics_report_job(spark: SparkSession, folder: str) -> DataFrame:
    run = company_run(spark, folder)
    metrics = run.holdout_metrics()
    write_report(metrics, f"{run.folder}/metrics", "csv")
    return metrics


def feature_attribution_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return company_run(spark, folder).attribution()


def daily_revenue_cogs_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """The day-by-day forecast to the horizon, with its CSV exports: the
    forecast, the holdout metrics and the best tree settings."""
    run = company_run(spark, folder)
    forecast = run.forecast()
    write_forecast(forecast, f"{run.folder}/forecast")
    if run.can_learn():
        write_report(run.holdout_metrics(), f"{run.folder}/metrics", "csv")
        run.write_best_settings()
    return forecast.select(DATE, *[(F.rint(F.col(t) * 100) / 100).alias(t)
                                   for t in run.config.targets])


def segment_feature_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_run(spark, folder).features()


def segment_revenue_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    run = segment_run(spark, folder)
    forecast = run.forecast()
    return forecast.select("segment", DATE, (F.rint(F.col("revenue") * 100) / 100).alias("revenue"))


def recursive_holdout_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout scores of the day-by-day forecast beside the one-step scores:
    per target the MAE, RMSE and R-squared of each, and the days scored."""
    run = company_run(spark, folder)
    series = run.recursive_validation_series()
    recursive = (regression_metrics(series, "actual", "predicted", ["target"])
                 .join(series.groupBy("target").agg(F.countDistinct(DATE).alias("days")),
                       "target"))
    one_step = run.holdout_metrics().select(
        "target", *[F.col(c).alias(f"one_step_{c}") for c in ("mae", "rmse", "r2")])
    return recursive.join(one_step, "target").select(
        "target", "days", "mae", "rmse", "r2", "one_step_mae", "one_step_rmse", "one_step_r2")


def segment_holdout_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, RMSE and R-squared of the pooled segment model per segment and
    target on the holdout days."""
    run = segment_run(spark, folder)
    metrics = regression_metrics(run.validation_series(), "actual", "predicted",
                                 ["segment", "target"])
    return metrics.select("segment", "target", "mae", "rmse", "r2")
