"""Model training on the feature marts with Spark MLlib.

Three supervised models, each trained and scored on executors:

* repeat purchase: classifier on the customer-features mart;
* lifetime value: regressor on the lifetime-value mart;
* late delivery: classifier on the delivery-performance mart.

Rows are split by a stable rule on an id (its last hex digit 0 to 2 is
held out), so a rerun holds out the same rows. Missing numeric features
become 0 with a separate "is missing" indicator; categorical features are
indexed with a slot for unseen and missing values. Each trainer stores its
fitted pipeline and a one-row metrics table, and returns the held-out
predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators.customer import PERSON, category_affinity, rfm_and_reviews
from marketlake.session import warehouse_root
from marketlake.sources.raw import raw_state
from marketlake.sources.storage import read_table, table_tag, write_table

SEED = 42
HOLDOUT_DIGITS = ("0", "1", "2")
RETURN_FEATURES = (
    "recency", "frequency", "monetary", "avg_review_score", "last_order_low_review_flag",
    "number_of_unique_product_categories",
)
SCORES = f"{PERSON} string, recency int, frequency bigint, monetary decimal(28,2), probability double, as_of timestamp_ntz, day date"


def is_held_out(id_column: str) -> Column:
    """True for ids whose last hex digit is 0, 1 or 2 (about 3 in 16)."""
    return F.lower(F.substring(F.col(id_column), -1, 1)).isin(*HOLDOUT_DIGITS)


def _prepare(df: DataFrame, numeric: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Numeric features as doubles with NULL as 0 plus a missing indicator."""
    cols = []
    for c in numeric:
        df = df.withColumn(f"{c}__missing", F.col(c).isNull().cast("double")).withColumn(
            f"{c}__value", F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        )
        cols += [f"{c}__value", f"{c}__missing"]
    return df, cols


def _pipeline(numeric_cols: list[str], categorical: Sequence[str], estimator, linear: bool = False) -> Pipeline:
    """Index categories, assemble features and fit ``estimator``.

    Trees take category indexes directly; a linear model gets one-hot
    categories and standardized numbers instead.
    """
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}__index", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in categorical
    ]
    if not linear:
        assembler = VectorAssembler(
            inputCols=numeric_cols + [f"{c}__index" for c in categorical], outputCol="features"
        )
        return Pipeline(stages=[*indexers, assembler, estimator])
    encoder = OneHotEncoder(
        inputCols=[f"{c}__index" for c in categorical], outputCols=[f"{c}__onehot" for c in categorical]
    )
    numbers = VectorAssembler(inputCols=numeric_cols, outputCol="numbers")
    scaler = StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True, withStd=True)
    assembler = VectorAssembler(
        inputCols=["scaled"] + [f"{c}__onehot" for c in categorical], outputCol="features"
    )
    stages = [*indexers] + ([encoder] if categorical else []) + [numbers, scaler, assembler, estimator]
    return Pipeline(stages=stages)


def _save(spark: SparkSession, model: PipelineModel, metrics: DataFrame, path: str, tag: str = "") -> None:
    """Store a model, then its metrics; their ``tag`` tells what it was trained on."""
    model.write().overwrite().save(f"{path}/model")
    write_table(metrics, f"{path}/metrics", tag=tag)


def train_classifier(
    data: DataFrame,
    id_column: str,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    min_bins: int = 64,
    linear: bool = False,
) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit a classifier; returns (model, held-out predictions, metrics).

    Gradient-boosted trees by default; ``linear`` fits a regularised
    logistic regression instead, which generalises better when the
    features carry only a weak signal. Trees split numbers into at least
    ``min_bins`` ranges. Predictions carry every column of
    ``data`` plus ``probability`` of the positive class. Metrics hold the
    held-out area under the ROC curve.
    """
    prepared, numeric_cols = _prepare(data.withColumn("_label", F.col(label).cast("double")), numeric)
    train = prepared.where(~is_held_out(id_column))
    test = prepared.where(is_held_out(id_column))
    if linear:
        # Regularisation is chosen by the log loss of 3-fold cross-validation on the
        # training rows. Where the features say little, a strong penalty keeps
        # probabilities near the overall share.
        lr = LogisticRegression(labelCol="_label", featuresCol="features", maxIter=100)
        grid = (
            ParamGridBuilder()
            .addGrid(lr.regParam, [0.01, 0.1, 1.0, 10.0, 100.0])
            .build()
        )
        search = CrossValidator(
            estimator=_pipeline(numeric_cols, categorical, lr, linear=True),
            estimatorParamMaps=grid,
            evaluator=MulticlassClassificationEvaluator(labelCol="_label", metricName="logLoss"),
            numFolds=3,
            seed=SEED,
            parallelism=4,
        )
        model = search.fit(train).bestModel
    else:
        # A tree needs a bin for each category, and one for unseen values.
        counted = [F.count_distinct(c) + 1 for c in categorical]
        bins = max(min_bins, *train.agg(F.lit(0), *counted).first())
        estimator = GBTClassifier(
            labelCol="_label", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1,
            maxBins=bins, seed=SEED,
        )
        model = _pipeline(numeric_cols, categorical, estimator).fit(train)
    scored = model.transform(test).withColumn("probability", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(
        labelCol="_label", rawPredictionCol="rawPrediction", metricName="areaUnderROC"
    ).evaluate(scored)
    metrics = scored.agg(F.count(F.lit(1)).alias("holdout_rows")).select(
        F.lit(float(auc)).alias("holdout_auc"), "holdout_rows",
        F.lit(train.count()).alias("train_rows"),
    )
    return model, scored.select(*data.columns, "probability"), metrics


def train_regressor(
    data: DataFrame, id_column: str, label: str, numeric: Sequence[str]
) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit a gradient-boosted tree regressor with absolute loss.

    Absolute loss aims at the conditional median, which suits revenue
    where most people spend nothing and a few spend a lot. Predictions are
    floored at 0. Metrics compare the held-out mean absolute error with
    that of predicting the training mean for everyone.
    """
    prepared, numeric_cols = _prepare(data.withColumn("_label", F.col(label).cast("double")), numeric)
    train = prepared.where(~is_held_out(id_column))
    test = prepared.where(is_held_out(id_column))
    gbt = GBTRegressor(
        labelCol="_label", featuresCol="features", lossType="absolute", maxIter=40, maxDepth=4,
        stepSize=0.1, seed=SEED,
    )
    model = _pipeline(numeric_cols, [], gbt).fit(train)
    train_mean = train.select(F.avg("_label")).scalar()
    scored = model.transform(test).withColumn("predicted", F.greatest(F.col("prediction"), F.lit(0.0)))
    metrics = scored.agg(
        F.avg(F.abs(F.col("_label") - F.col("predicted"))).alias("holdout_mae"),
        F.avg(F.abs(F.col("_label") - train_mean)).alias("baseline_mae"),
        F.count(F.lit(1)).alias("holdout_rows"),
    )
    return model, scored.select(*data.columns, "predicted"), metrics


# ---------------------------------------------------------------- jobs


def _models_root(spark: SparkSession, raw_dir: str) -> str:
    return f"{warehouse_root(spark, raw_dir)}/models"


def _stored_predictions(spark: SparkSession, predictions: DataFrame, path: str) -> DataFrame:
    """Predictions written once, so that they no longer read the mart they came from."""
    write_table(predictions, f"{path}/predictions")
    return read_table(spark, f"{path}/predictions")


def train_repeat_purchase_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predict whether a person buys again within six months; held-out scores."""
    state = raw_state(spark, raw_dir)
    features = jobs.customer_features(spark, raw_dir).where(F.col("customer_unique_id").isNotNull())
    model, scored, metrics = train_classifier(
        features,
        "customer_unique_id",
        "will_return_in_6m",
        RETURN_FEATURES,
        ["most_frequent_product_category"],
        linear=True,
    )
    _save(spark, model, metrics, f"{_models_root(spark, raw_dir)}/repeat_purchase", state)
    predictions = scored.select("customer_unique_id", "will_return_in_6m", "probability")
    return _stored_predictions(spark, predictions, f"{_models_root(spark, raw_dir)}/repeat_purchase")


def score_people(fact: DataFrame, model: PipelineModel) -> DataFrame:
    """The chance that each known person buys again in the six months after the latest purchase.

    Features are those the model was trained on, over the whole fact and counted
    from the latest purchase, given as ``as_of``.
    """
    latest = fact.agg(F.max("purchased_at")).scalar()
    rows = fact.where(F.col(PERSON).isNotNull() & F.col("purchased_at").isNotNull())
    people = rfm_and_reviews(rows, latest).join(category_affinity(rows), PERSON, "left")
    scored = model.transform(_prepare(people, RETURN_FEATURES)[0])
    chance = vector_to_array("probability")[1].alias("probability")
    return scored.select(PERSON, "recency", "frequency", "monetary", chance, latest.alias("as_of"))


def repeat_purchase_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every buyer's chance of buying again within six months of the latest purchase.

    Uses the stored classifier, trained first if the raw files have changed
    since. Scores are kept by day, so earlier ones can be compared with what people did.
    """
    root = f"{_models_root(spark, raw_dir)}/repeat_purchase"
    if table_tag(spark, f"{root}/metrics") != raw_state(spark, raw_dir):
        train_repeat_purchase_classifier(spark, raw_dir)
    fact = jobs.current_order_fact(spark, raw_dir)
    scores = score_people(fact, PipelineModel.load(f"{root}/model")).withColumn("day", F.col("as_of").cast("date"))
    write_table(scores, f"{root}/scores", partition_by=["day"])
    stored = spark.read.schema(SCORES).parquet(f"{root}/scores")
    today = fact.agg(F.max("purchased_at").cast("date")).scalar()
    return stored.where(F.col("day") == today).drop("as_of", "day")


def train_lifetime_value_regressor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predict six-month revenue per person; held-out actual and predicted values."""
    data = jobs.customer_lifetime_value(spark, raw_dir).where(F.col("customer_unique_id").isNotNull())
    model, scored, metrics = train_regressor(
        data, "customer_unique_id", "future_6m_revenue", ["recency", "frequency", "monetary"]
    )
    _save(spark, model, metrics, f"{_models_root(spark, raw_dir)}/lifetime_value")
    predictions = scored.select(
        "customer_unique_id", "future_6m_revenue", F.col("predicted").alias("predicted_revenue")
    )
    return _stored_predictions(spark, predictions, f"{_models_root(spark, raw_dir)}/lifetime_value")


def train_late_delivery_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predict late delivery per order and seller; held-out scores."""
    data = jobs.delivery_performance(spark, raw_dir).where(F.col("is_late").isNotNull())
    model, scored, metrics = train_classifier(
        data,
        "order_id",
        "is_late",
        ["seller_handling_days", "carrier_transit_days", "purchase_day_of_week", "purchase_month",
         "distance_km", "number_of_items", "total_price", "total_freight_value"],
        ["seller_state", "customer_state"],
    )
    _save(spark, model, metrics, f"{_models_root(spark, raw_dir)}/late_delivery")
    predictions = scored.select("order_id", "seller_id", "is_late", "probability")
    return _stored_predictions(spark, predictions, f"{_models_root(spark, raw_dir)}/late_delivery")
