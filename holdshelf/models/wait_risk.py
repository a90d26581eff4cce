"""Predict the risk that a hold stays unfilled too long, based on its record's demand and supply."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    sqrt,
)

from holdshelf.functions.rules import (
    has_record_type,
    is_local_unfrozen,
    is_reportable_material,
    is_unfilled,
    ratio_threshold,
)
from holdshelf.models.features import feature_vector, with_prior
from holdshelf.operators.joins import lookup
from holdshelf.plans.baseline import get_holds_for_records
from holdshelf.plans.records import get_baseline_records
from holdshelf.plans.supply import with_active_copies, with_ordered_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import VOLUME
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.versioned import VersionedFolder
from holdshelf.sources.workspace import materialize, new_temp_path

# Cap on holds per copy. Higher ratios carry no additional signal about the wait.
_SATURATED_RATIO = 20
# Split titles into five folds by id, with one for testing and one for feature selection.
_FOLDS, _TEST_FOLD, _VALIDATION_FOLD = 5, 0, 1
# Feature groups selected using compute_validation_auc.
FEATURES = ("pressure", "holds", "supply", "level", "title_age", "material")


def _build_feature_columns(
    group_names: Sequence[str], policy: HoldsPolicy
) -> list[Column]:
    holds = col("holds")
    copies = col("count_active_copies")
    age_days = datediff(
        lit(policy.as_of.date()), col("cataloging_date_gmt").cast("date")
    )
    feature_groups = {
        "pressure": [log1p(least(holds / (copies + 1), lit(_SATURATED_RATIO)))],
        "holds": [log(holds)],
        "supply": [copies == 0, log1p(greatest("count_copies_on_order", lit(0)))],
        "level": [has_record_type(VOLUME)],
        "title_age": [log1p(greatest(age_days, lit(0))), age_days.isNull()],
        "material": [log(ratio_threshold(policy)), is_reportable_material(policy)],
    }
    return [feature for name in group_names for feature in feature_groups[name]]


def _in_fold(fold: int) -> Column:
    return pmod("bib_record_id", lit(_FOLDS)) == fold


def build_record_features(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return supply and total, dated and unfilled hold counts per baseline record with a title."""
    hold_counts = (
        tables.holds.filter(is_local_unfrozen())
        .groupBy("record_id")
        .agg(
            count("*").alias("holds"),
            count("placed_gmt").alias("dated_holds"),
            count_if(is_unfilled(policy)).alias("unfilled_holds"),
        )
    )
    titles = tables.titles.select(
        col("record_id").alias("bib_record_id"), "cataloging_date_gmt"
    )
    return (
        hold_counts.join(get_baseline_records(tables), "record_id")
        .filter(col("bib_record_id").isNotNull())
        .transform(with_active_copies, tables, policy)
        .transform(lookup, titles, "bib_record_id", "left")
        .transform(with_ordered_copies, tables, policy)
    )


def _build_weighted_examples(
    records: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Build one weighted example per record and label, since a record's holds share all features.

    A record's total weight is the square root of its dated hold count, so that a single bestseller
    cannot dominate training.
    """
    unfilled = col("unfilled_holds")
    dated = col("dated_holds")
    label_counts = posexplode(array(dated - unfilled, unfilled)).alias("label", "alike")
    return (
        records.select("*", label_counts)
        .filter(col("alike") > 0)
        .select(
            feature_vector(features),
            "label",
            (col("alike") / sqrt(dated)).alias("weight"),
        )
    )


def _fit(records: DataFrame, features: Sequence[Column]) -> LogisticRegressionModel:
    estimator = LogisticRegression(weightCol="weight", regParam=0.005, tol=1e-4)
    return estimator.fit(
        with_prior(_build_weighted_examples(records, features), len(features))
    )


def compute_validation_auc(
    records: DataFrame, group_names: Sequence[str], policy: HoldsPolicy
) -> float:
    """Return the weighted validation ROC AUC for the feature groups in ``group_names``.

    ``records`` comes from :func:`build_record_features`. Three folds are used for training and a
    fourth for validation. The test fold is excluded, so the metric is safe for feature selection.
    """
    train_val_df = records.filter(~_in_fold(_TEST_FOLD))
    features = _build_feature_columns(group_names, policy)
    model = _fit(train_val_df.filter(~_in_fold(_VALIDATION_FOLD)), features)
    # An unsaved model references its SparkSession, so send only its coefficients to the executors.
    values = vector_to_array(col("features"))
    coefficients = model.coefficients.toArray().tolist()
    margin = sum(values[i] * coefficient for i, coefficient in enumerate(coefficients))
    examples = _build_weighted_examples(
        train_val_df.filter(_in_fold(_VALIDATION_FOLD)), features
    )
    predictions = examples.withColumn("rawPrediction", margin)
    return BinaryClassificationEvaluator(weightCol="weight").evaluate(predictions)


def train_risk_model(records: DataFrame, path: str, policy: HoldsPolicy) -> None:
    """Fit a logistic regression on the features in ``records`` and save it to ``path``."""
    _fit(records, _build_feature_columns(FEATURES, policy)).save(path)


def score_holds(
    holds: DataFrame, records: DataFrame, path: str, policy: HoldsPolicy
) -> DataFrame:
    """Use the saved model to predict ``risk`` for the dated baseline holds on ``records``."""
    features = feature_vector(_build_feature_columns(FEATURES, policy))
    risk_scores = (
        LogisticRegressionModel.load(path)
        .transform(records.select("record_id", "bib_record_id", features))
        .select(
            "record_id",
            "bib_record_id",
            vector_to_array("probability")[1].alias("risk"),
        )
    )
    dated_holds = get_holds_for_records(risk_scores, holds).filter(
        isnotnull("placed_gmt")
    )
    return dated_holds.select(
        "id", "bib_record_id", is_unfilled(policy).alias("is_unfilled"), "risk"
    )


def long_wait_risk(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    policy: HoldsPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Train the long-wait risk model on four folds of titles and score the test fold's holds."""
    tables = SourceTables.of(spark, source)
    model_store = VersionedFolder(spark, target or new_temp_path(spark, "wait-risk"))
    records = materialize(build_record_features(tables, policy), "held-records")
    is_test = _in_fold(_TEST_FOLD)
    with model_store.replacement() as staged_version:
        model_path = f"{staged_version.path}/model"
        train_risk_model(records.filter(~is_test), model_path, policy)
    return score_holds(tables.holds, records.filter(is_test), model_path, policy)
