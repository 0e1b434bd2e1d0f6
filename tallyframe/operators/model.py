"""A fraud classifier fitted on the day-based holdout.

Logistic regression from Spark ML on every warehouse column: numbers with a
missing-value indicator each, and texts hashed to places of one vector.  It is
fitted on the labelled rows up to the cutoff day and scores the later
validation rows and the unlabelled split, so no later information leaks into
the fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyframe.operators.analysis import fold_of
from tallyframe.spec import DEFAULT_SPEC, WarehouseSpec

#: Vector places that the values of text columns are hashed to.
TEXT_PLACES = 4096


def feature_frame(rows: DataFrame, cutoff: int, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Model inputs of each row: all numbers, which of them are missing, all texts, fold and label.

    The key, the time and the day are no inputs, as they only tell when a
    transaction took place.  Without a column ``weight`` every row counts once.
    """
    left_out = {spec.key, spec.time, spec.label, spec.split_col, "day_index", "weight"}
    inputs = [f for f in rows.schema if f.name not in left_out]
    texts = [F.col(f"`{f.name}`").alias(f"t_{i}") for i, f in enumerate(inputs) if isinstance(f.dataType, StringType)]
    numbers = [F.col(f"`{f.name}`").cast("double") for f in inputs if not isinstance(f.dataType, StringType)]
    fold = F.when(F.col(spec.label).isNull(), F.lit("unlabelled")).otherwise(fold_of(cutoff))
    return rows.select(
        spec.key, spec.split_col, spec.label, fold.alias("fold"),
        (F.col("weight") if "weight" in rows.columns else F.lit(1)).cast("double").alias("weight"),
        array_to_vector(F.array(*[F.coalesce(n, F.lit(0.0)) for n in numbers])).alias("numbers"),
        array_to_vector(F.array(*[n.isNull().cast("double") for n in numbers])).alias("missing"),
        *texts,
    )


def fit_and_score(features: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC,
                  max_iter: int = 50, reg: float = 0.01) -> tuple[DataFrame, float | None]:
    """Fit on the ``fit`` fold; score the other folds; return scores and validation AUC."""
    texts = [c for c in features.columns if c.startswith("t_")]
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=texts, outputCol="texts", numFeatures=TEXT_PLACES),
        VectorAssembler(inputCols=["numbers", "missing", "texts"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=max_iter, regParam=reg),
    ])
    train = features.where(F.col("fold") == "fit").withColumn("label", F.col(spec.label).cast("double"))
    model = pipeline.fit(train)
    scored = model.transform(features.where(F.col("fold") != "fit").withColumn(
        "label", F.coalesce(F.col(spec.label).cast("double"), F.lit(0.0))))
    out = scored.select(
        spec.key, spec.split_col, "fold", F.col(spec.label),
        F.element_at(vector_to_array(F.col("probability")), 2).alias("fraud_score"),
    )
    validation = scored.where(F.col("fold") == "validation")
    auc = None
    if validation.limit(1).count():
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                            weightCol="weight").evaluate(validation)
    return out, auc
