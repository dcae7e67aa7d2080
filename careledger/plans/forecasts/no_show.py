"""Predict no-show probability from features available at booking time.

Uses logistic regression with feature hashing, so the model size is independent of the data and
missing or unseen values do not contribute to the prediction.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.columns import union_by_name
from careledger.plans.appointments.inputs import (
    clean_columns,
    parse_dates,
    with_wait_days,
)
from careledger.plans.appointments.vocabulary import ATTENDED, NO_SHOW
from careledger.session import create_literal_df

_CATEGORICAL_COLUMNS = (
    "site",
    "specialty_name",
    "visit_type",
    "affiliation",
    "appt_kind",
)
_DERIVED_FEATURES = {
    "months_ahead": "double(least(greatest(wait_days, 0), 60)) / 30",
    "age_decade": "string(floor(datediff(appt_date, birth_date) / 3652.5))",
}
_NUM_HASHED_FEATURES = 1 << 12
# The L2 penalty is divided by the row count, so it regularises small training sets the most.
_L2_PENALTY = 10.0


def build_booking_features(bookings: DataFrame) -> DataFrame:
    """Build features from raw bookings. The ``no_show`` label is null unless attended or missed."""
    parsed = with_wait_days(
        parse_dates(clean_columns(bookings, ["status"]), "birth_date")
    )
    return parsed.selectExpr(
        "row_ord",
        "appt_date",
        f"CASE status WHEN '{NO_SHOW}' THEN true WHEN '{ATTENDED}' THEN false END AS no_show",
        *[f"lower(nullif({name}, '')) AS {name}" for name in _CATEGORICAL_COLUMNS],
        *[f"{expr} AS {name}" for name, expr in _DERIVED_FEATURES.items()],
    )


def train(features: DataFrame, model_path: str) -> PipelineModel:
    """Fit the model on labelled bookings and save it to ``model_path``, which must not exist."""
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_COLUMNS, *_DERIVED_FEATURES],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    # Add one featureless example per class so that training works on empty or single-class data.
    prior = create_literal_df(
        features.sparkSession, [(True,), (False,)], "no_show boolean"
    )
    examples = hasher.transform(
        union_by_name(features.filter("no_show IS NOT NULL"), prior)
    )
    examples = examples.selectExpr("features", "double(no_show) AS label").persist()
    try:
        regression = LogisticRegression(
            regParam=_L2_PENALTY / examples.count(),
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        model = PipelineModel([hasher, regression.fit(examples)])
    finally:
        examples.unpersist()
    model.save(model_path)
    return model


def load(model_path: str) -> PipelineModel:
    """Load a model saved by :func:`train`."""
    return PipelineModel.load(model_path)


def score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each booking's predicted no-show ``probability`` and its label, if known."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(features).select("row_ord", "no_show", probability)
