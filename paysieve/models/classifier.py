"""A logistic regression fraud classifier trained on analyst verdicts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from paysieve.execution import cached
from paysieve.fraud.reviews import verdicts

# Features derived from payment, user and merchant attributes, never from IDs or reviews. Each is
# centred so that 0, which is imputed for missing values, is neutral.
PREDICTORS = {
    "log_amount": "ln(1 + amount) - 3.5",
    "small_amount": "greatest(2.5 - ln(1 + amount), 0)",
    "large_amount": "least(greatest(ln(1 + amount) - 5, 0), 3)",
    "declined": "status = 'declined'",
    "retries": "ln(greatest(attempt_number, 1))",
    "at_night": "hour(timestamp) < 6",
    "via_api": "device_type = 'api'",
    "unverified_card": "endswith(payment_method, '_card') AND NOT three_ds_verified",
    "verified_card": "three_ds_verified",
    "international": "is_international",
    "away_from_home": "country <> user_country",
    "payer_risk": "user_risk / 100 - 0.5",
    "payer_inactive": "NOT user_active",
    "payer_unverified": "NOT user_verified",
    "payer_is_new": "datediff(timestamp, user_since) < 30",
    "payee_risk": "merchant_risk / 100 - 0.5",
    "payee_chargebacks": "chargeback_rate - 1",
    "payee_inactive": "NOT merchant_active",
    "payee_is_new": "datediff(timestamp, merchant_since) < 90",
}


def train(
    payments: DataFrame, reviews: DataFrame, regularization: float = 0.01
) -> PipelineModel:
    """Fit a pipeline on the payments that have a verdict. Requires party attributes.

    The pipeline includes the feature definitions. If either class is missing, it predicts the
    smoothed fraud rate for every payment.
    """
    exprs = [
        f"coalesce(double({sql}), 0) AS {name}" for name, sql in PREDICTORS.items()
    ]
    featurizer = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    assembler = VectorAssembler(inputCols=list(PREDICTORS), outputCol="features")
    estimator = LogisticRegression(family="binomial", regParam=regularization, tol=1e-5)
    examples = payments.join(verdicts(reviews), "transaction_id")
    with cached(examples.selectExpr("*", "double(is_fraud) AS label")) as labelled:
        total, fraud_count = labelled.selectExpr(
            "count(*)", "count_if(is_fraud)"
        ).first()
        if 0 < fraud_count < total:
            return Pipeline(stages=[featurizer, assembler, estimator]).fit(labelled)
    prior = (fraud_count + 1) / (total + 2)
    fallback = SQLTransformer(
        statement=f"SELECT *, double({prior}) AS fraud_score FROM __THIS__"
    )
    return PipelineModel([fallback])


def score(payments: DataFrame, model_path: str) -> DataFrame:
    """Return `transaction_id` and `fraud_score` using a saved model. Requires party attributes."""
    scored = PipelineModel.load(model_path).transform(payments)
    if "probability" in scored.columns:
        scored = scored.withColumn("fraud_score", vector_to_array("probability")[1])
    return scored.select("transaction_id", "fraud_score")
