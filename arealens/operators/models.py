"""Learned estimates: sale prices from place, property and time, and energy ratings from
certificate features. Both are Spark ML pipelines, fitted and applied on the cluster."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.functions import lenient_double

# Categorical inputs of the sale price model; each gets its own coefficients.
PRICE_CATEGORIES = ["postcode_district", "postcode_sector", "property_type", "old_new", "duration"]
# Sales dated on or after this day are predicted; earlier ones train the model.
PRICE_CUTOFF = dt.date(2024, 1, 1)

# Categorical and numeric inputs of the energy rating model.
RATING_CATEGORIES = [
    "property_type", "built_form", "construction_age_band", "main_heating_description", "walls_description",
    "potential_energy_rating",
]
RATING_NUMBERS = ["total_floor_area", "number_habitable_rooms"]
# Numbers whose effect need not be linear, cut into steps of this width.
RATING_STEPS = {"potential_energy_efficiency": 2}
RATINGS = ["A", "B", "C", "D", "E", "F", "G"]
RATING_CUTOFF = dt.date(2023, 1, 1)


def _indexed(columns: list[str]) -> tuple[list, list[str]]:
    """Index and one-hot encode categorical columns; unseen or NULL values get their own slot."""
    stages, outputs = [], []
    for c in columns:
        stages.append(StringIndexer(inputCol=f"_{c}", outputCol=f"_{c}_ix", handleInvalid="keep"))
        outputs.append(f"_{c}_ix")
    encoder = OneHotEncoder(inputCols=outputs, outputCols=[f"{o}_vec" for o in outputs], handleInvalid="keep")
    return stages + [encoder], [f"{o}_vec" for o in outputs]


def _categorical_inputs(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({f"_{c}": F.coalesce(F.col(c).cast("string"), F.lit("(missing)")) for c in columns})


def _sale_time(df: DataFrame) -> DataFrame:
    """Years since 2000 as a number, for a log-linear price trend."""
    return df.withColumn("_t", (F.unix_timestamp(F.col("date").cast("timestamp")) / F.lit(365.25 * 86400.0)) - 30.0)


def fit_sale_price_model(train: DataFrame, reg: float = 0.01, iterations: int = 30) -> PipelineModel:
    """Log-linear model: log price = place and property effects + a time trend.

    The prepared training rows are kept (memory, then disk) while the indexers and the
    solver pass over them, so cleaning runs once rather than once per pass.

    The one-hot place features are sparse, so the fit scales with the number of sales,
    and L2 regularisation shrinks rarely seen sectors towards their district. L-BFGS
    is the solver at every size. Each iteration is one pass over the training rows; 30 reach the accuracy of a full solve.
    """
    stages, vectors = _indexed(PRICE_CATEGORIES)
    assembler = VectorAssembler(inputCols=[*vectors, "_t"], outputCol="_features")
    lr = LinearRegression(featuresCol="_features", labelCol="_log_price", regParam=reg, elasticNetParam=0.0,
                          solver="l-bfgs", maxIter=iterations, predictionCol="_log_pred")
    rows = _sale_time(_categorical_inputs(train, PRICE_CATEGORIES)).withColumn("_log_price", F.log(F.greatest("price", F.lit(1))))
    rows = rows.select(*[f"_{c}" for c in PRICE_CATEGORIES], "_t", "_log_price").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[*stages, assembler, lr]).fit(rows)
    finally:
        rows.unpersist()


def predict_sale_price(sales: DataFrame, cutoff: dt.date = PRICE_CUTOFF) -> DataFrame:
    """Fit on priced sales before ``cutoff`` and predict every priced sale of its year onwards."""
    priced = sales.where(F.col("price").isNotNull() & F.col("date").isNotNull())
    train = priced.where(F.col("date") < F.lit(cutoff))
    test = sales.where(F.col("price").isNotNull() & (F.col("year") == cutoff.year))
    model = fit_sale_price_model(train)
    scored = model.transform(_sale_time(_categorical_inputs(test, PRICE_CATEGORIES)))
    return scored.select("transaction_id", F.exp("_log_pred").alias("predicted_price"))


def baseline_sale_price(sales: DataFrame, cutoff: dt.date = PRICE_CUTOFF) -> DataFrame:
    """The yardstick: last year's median of the same district and type, else district, else all."""
    prev = sales.where(F.col("price").isNotNull() & (F.col("year") == cutoff.year - 1))
    by_type = prev.groupBy("postcode_district", "property_type").agg(F.median("price").alias("_m1"))
    by_district = prev.groupBy("postcode_district").agg(F.median("price").alias("_m2"))
    overall = prev.agg(F.median("price")).scalar()
    test = sales.where(F.col("price").isNotNull() & (F.col("year") == cutoff.year))
    return (
        test.join(by_type, ["postcode_district", "property_type"], "left")
        .join(by_district, "postcode_district", "left")
        .select("transaction_id", "price", F.coalesce("_m1", "_m2", overall).cast("double").alias("predicted_price"))
    )


def median_relative_error(predicted: DataFrame, actual: DataFrame) -> DataFrame:
    """One-row median of |predicted − price| / price over matching rows."""
    joined = predicted.select("transaction_id", "predicted_price").join(
        actual.select("transaction_id", "price"), "transaction_id"
    )
    return joined.agg(
        F.median(F.abs(F.col("predicted_price") - F.col("price")) / F.col("price")).alias("median_relative_error")
    )


def _rating_inputs(certs: DataFrame) -> DataFrame:
    steps = {c: F.floor(lenient_double(c) / width).cast("string") for c, width in RATING_STEPS.items()}
    df = _categorical_inputs(certs.withColumns(steps), [*RATING_CATEGORIES, *RATING_STEPS])
    return df.withColumns(
        {
            "_total_floor_area": F.log1p(F.greatest(F.coalesce(F.col("total_floor_area"), F.lit(0.0)), F.lit(0.0))),
            "_number_habitable_rooms": F.coalesce(F.col("number_habitable_rooms").try_cast("double"), F.lit(0.0)),
            "_area_known": F.col("total_floor_area").isNotNull().cast("double"),
        }
    )


def fit_energy_rating_model(train: DataFrame, reg: float = 0.001, iterations: int = 50) -> PipelineModel:
    """Multinomial logistic regression of the rating on one-hot certificate features."""
    stages, vectors = _indexed([*RATING_CATEGORIES, *RATING_STEPS])
    label = StringIndexer(inputCol="current_energy_rating", outputCol="_label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(
        inputCols=[*vectors, "_total_floor_area", "_number_habitable_rooms", "_area_known"], outputCol="_features"
    )
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial", regParam=reg,
                            maxIter=iterations, predictionCol="_pred")
    rows = _rating_inputs(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[*stages, label, assembler, lr]).fit(rows)
    finally:
        rows.unpersist()


def predict_energy_rating(certs: DataFrame, cutoff: dt.date = RATING_CUTOFF) -> DataFrame:
    """Fit on certificates lodged before ``cutoff`` and predict those lodged on or after it."""
    rated = certs.where(F.col("current_energy_rating").isin(RATINGS))
    train = rated.where(F.col("lodgement_date") < F.lit(cutoff))
    test = rated.where(F.col("lodgement_date") >= F.lit(cutoff))
    model = fit_energy_rating_model(train)
    labels = next(m for m in model.stages if getattr(m, "getOutputCol", None) and m.getOutputCol() == "_label").labels
    to_text = IndexToString(inputCol="_pred", outputCol="predicted_rating", labels=labels)
    return to_text.transform(model.transform(_rating_inputs(test))).select("lmk_key", "predicted_rating")
