"""Uplift meta-learners on MLlib gradient-boosted trees.

The outcome is churn, so every learner reports
``uplift = P(churn | control) - P(churn | treated)``: positive uplift means
the campaign lowers churn.  Base learners are MLlib estimators fitted on the
cluster; models that do not depend on each other are fitted concurrently
(Spark runs jobs from several driver threads side by side).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.models.common import feature_array, materialise
from retainlab.models.forests import CausalForest, UpliftForest, fit_causal_forest, fit_uplift_forest
from retainlab.operators.ranking import hash_uniform


@dataclass(frozen=True)
class BoostSettings:
    trees: int = 100
    depth: int = 4
    rate: float = 0.1
    row_sample: float = 0.8
    col_sample: float = 0.8
    seed: int = 42

    def classifier(self) -> GBTClassifier:
        return GBTClassifier(maxIter=self.trees, maxDepth=self.depth, stepSize=self.rate,
                             subsamplingRate=self.row_sample, featureSubsetStrategy=str(self.col_sample),
                             seed=self.seed, featuresCol="features", labelCol="label")

    def regressor(self) -> GBTRegressor:
        return GBTRegressor(maxIter=self.trees, maxDepth=self.depth, stepSize=self.rate,
                            subsamplingRate=self.row_sample, featureSubsetStrategy=str(self.col_sample),
                            seed=self.seed, featuresCol="features", labelCol="label")


def churn_classifier(base: BoostSettings | Estimator) -> tuple[Estimator, dict]:
    """An unfitted classifier that reads ``features`` and ``label``, and its settings.

    ``base`` is any MLlib classifier that gives probabilities, or the settings of boosted trees.
    """
    if isinstance(base, BoostSettings):
        return base.classifier(), asdict(base)
    own = base.copy({base.featuresCol: "features", base.labelCol: "label"})
    return own, {"classifier": type(base).__name__} | {p.name: own.getOrDefault(p) for p in own.params if own.isDefined(p)}


T_LEARNER = BoostSettings(100, 4, 0.1, 0.8, 0.8)
X_OUTCOME = BoostSettings(120, 4, 0.08, 0.8, 0.8)
X_PROPENSITY = BoostSettings(80, 3, 0.1, 1.0, 1.0)


def in_parallel(*fits: Callable[[], object]) -> list:
    """Run independent fits concurrently; each submits its own Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        return [f.result() for f in [pool.submit(fit) for fit in fits]]


def with_vector(df: DataFrame, features: Sequence[str], extra: Sequence[F.Column] = ()) -> DataFrame:
    """Attach an MLlib ``features`` vector built from the feature columns (NULL read as 0)."""
    arr = feature_array(features)
    if extra:
        arr = F.concat(arr, F.array(*[c.cast("double") for c in extra]))
    return df.withColumn("features", array_to_vector(arr))


def _prob(model, df: DataFrame, name: str) -> DataFrame:
    out = model.transform(df)
    return out.withColumn(name, vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")


def _pred(model, df: DataFrame, name: str) -> DataFrame:
    return model.transform(df).withColumnRenamed("prediction", name)


@dataclass
class TLearner:
    """One churn classifier per arm; uplift = p_control - p_treated."""
    features: list[str]
    control: Model
    treated: Model
    settings: dict = field(default_factory=dict)

    @staticmethod
    def fit(train: DataFrame, features: Sequence[str], base: BoostSettings | Estimator = T_LEARNER) -> "TLearner":
        classifier, settings = churn_classifier(base)
        rows = with_vector(train, features).withColumn("label", F.col("outcome").cast("double"))
        c, t = in_parallel(lambda: classifier.fit(rows.where(F.col("treatment") == 0)),
                           lambda: classifier.fit(rows.where(F.col("treatment") == 1)))
        return TLearner(list(features), c, t, settings)

    def transform(self, df: DataFrame) -> DataFrame:
        v = with_vector(df, self.features)
        v = _prob(self.control, v, "p_control")
        v = _prob(self.treated, v, "p_treated")
        return v.drop("features").withColumn("uplift", F.col("p_control") - F.col("p_treated"))


@dataclass
class SLearner:
    """One churn classifier with treatment as a feature, scored under both arms."""
    features: list[str]
    model: Model
    settings: dict = field(default_factory=dict)

    @staticmethod
    def fit(train: DataFrame, features: Sequence[str], base: BoostSettings | Estimator = T_LEARNER) -> "SLearner":
        classifier, settings = churn_classifier(base)
        rows = with_vector(train, features, [F.col("treatment")]).withColumn("label", F.col("outcome").cast("double"))
        return SLearner(list(features), classifier.fit(rows), settings)

    def transform(self, df: DataFrame) -> DataFrame:
        c = _prob(self.model, with_vector(df, self.features, [F.lit(0)]), "p_control").drop("features")
        both = _prob(self.model, with_vector(c, self.features, [F.lit(1)]), "p_treated").drop("features")
        return both.withColumn("uplift", F.col("p_control") - F.col("p_treated"))


@dataclass
class XLearner:
    """Two-stage learner: arm outcome models, imputed effects, propensity weighting.

    ``tau1`` is fitted to ``y - mu0(x)`` on treated rows and ``tau0`` to
    ``mu1(x) - y`` on controls, with the outcome models' probabilities; the
    treated-minus-control effect is ``g tau0 + (1 - g) tau1`` and uplift is
    its negation.
    """
    features: list[str]
    mu0: GBTClassificationModel
    mu1: GBTClassificationModel
    tau0: GBTRegressionModel
    tau1: GBTRegressionModel
    g: GBTClassificationModel
    settings: dict = field(default_factory=dict)

    @staticmethod
    def fit(train: DataFrame, features: Sequence[str], outcome: BoostSettings = X_OUTCOME,
            propensity: BoostSettings = X_PROPENSITY) -> "XLearner":
        rows = with_vector(train, features)
        y = rows.withColumn("label", F.col("outcome").cast("double"))
        mu0, mu1, g = in_parallel(
            lambda: outcome.classifier().fit(y.where(F.col("treatment") == 0)),
            lambda: outcome.classifier().fit(y.where(F.col("treatment") == 1)),
            lambda: propensity.classifier().fit(rows.withColumn("label", F.col("treatment").cast("double"))))
        treated = _prob(mu0, rows.where(F.col("treatment") == 1), "_mu0").withColumn(
            "label", F.col("outcome") - F.col("_mu0"))
        control = _prob(mu1, rows.where(F.col("treatment") == 0), "_mu1").withColumn(
            "label", F.col("_mu1") - F.col("outcome"))
        tau1, tau0 = in_parallel(lambda: outcome.regressor().fit(treated),
                                 lambda: outcome.regressor().fit(control))
        return XLearner(list(features), mu0, mu1, tau0, tau1, g, {"outcome": asdict(outcome), "propensity": asdict(propensity)})

    def transform(self, df: DataFrame) -> DataFrame:
        v = with_vector(df, self.features)
        v = _prob(self.g, v, "propensity")
        v = _pred(self.tau0, v, "_tau0")
        v = _pred(self.tau1, v, "_tau1")
        effect = F.col("propensity") * F.col("_tau0") + (1 - F.col("propensity")) * F.col("_tau1")
        return v.drop("features").withColumn("uplift", -effect).drop("_tau0", "_tau1")


NUISANCE = BoostSettings(50, 3, 0.1, 1.0, 1.0)


def residualise(train: DataFrame, features: Sequence[str], folds: int = 2, seed: int = 42,
                settings: BoostSettings = NUISANCE) -> DataFrame:
    """Cross-fitted residuals ``y_res = y - m(x)`` and ``t_res = t - e(x)``.

    Rows fall into folds by a hash of ``user_id``; each fold is predicted by
    outcome and treatment models fitted on the other folds (all fits run
    concurrently).
    """
    rows = with_vector(train, features).withColumn(
        "_fold", F.floor(hash_uniform(seed, "user_id", salt="fold") * folds).cast("int"))
    fits = []
    for k in range(folds):
        other = rows.where(F.col("_fold") != k)
        fits.append(lambda o=other: settings.regressor().fit(o.withColumn("label", F.col("outcome").cast("double"))))
        fits.append(lambda o=other: settings.regressor().fit(o.withColumn("label", F.col("treatment").cast("double"))))
    models = in_parallel(*fits)
    parts = []
    for k in range(folds):
        m, e = models[2 * k], models[2 * k + 1]
        fold = _pred(m, rows.where(F.col("_fold") == k), "_m")
        fold = _pred(e, fold, "_e")
        parts.append(fold.withColumns({"y_res": F.col("outcome") - F.col("_m"),
                                       "t_res": F.col("treatment") - F.col("_e")}).drop("_m", "_e"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("features", "_fold")


@dataclass
class UpliftForestLearner:
    """KL-divergence uplift forest (200 trees, depth 6, leaves of at least 100 rows)."""
    forest: UpliftForest

    @staticmethod
    def fit(train: DataFrame, features: Sequence[str]) -> "UpliftForestLearner":
        return UpliftForestLearner(fit_uplift_forest(train, features))

    @property
    def settings(self) -> dict:
        return self.forest.forest.meta

    def transform(self, df: DataFrame) -> DataFrame:
        return df.join(self.forest.transform(df), "user_id")


@dataclass
class CausalForestLearner:
    """Honest causal forest on cross-fitted residuals; uplift is the negated treated-minus-control effect."""
    forest: CausalForest

    @staticmethod
    def fit(train: DataFrame, features: Sequence[str]) -> "CausalForestLearner":
        res = materialise(residualise(train, features))
        return CausalForestLearner(fit_causal_forest(res, features))

    @property
    def settings(self) -> dict:
        return self.forest.forest.meta

    def transform(self, df: DataFrame) -> DataFrame:
        return df.join(self.forest.transform(df), "user_id")
