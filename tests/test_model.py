"""Held-out quality of the day-holdout classifier on made-up transactions."""

from pyspark.sql import functions as F

from tallyframe.operators import model


def test_classifier_separates_a_learnable_signal(spark):
    # Made-up rows: fraud whenever the amount is large, days 1..200, the last days unlabelled.
    rows = spark.range(0, 4000).select(
        F.col("id").alias("TransactionID"),
        F.when(F.col("id") % 5 == 0, F.lit(900.0) + F.col("id") % 7).otherwise(F.lit(20.0) + F.col("id") % 11)
        .alias("TransactionAmt"),
        F.when(F.col("id") % 3 == 0, F.lit("A")).otherwise(F.lit("C")).alias("ProductCD"),
        (F.col("id") % 200 + 1).cast("smallint").alias("day_index"),
        (F.col("id") % 24).cast("tinyint").alias("hour_slot"),
        (F.col("id") % 4 == 0).alias("has_identity"),
        F.lit(1).cast("bigint").alias("weight"),
    ).withColumn("isFraud", F.when(F.col("day_index") <= 180, (F.col("TransactionAmt") > 500).cast("smallint")))
    rows = rows.withColumn("dataset_split", F.when(F.col("isFraud").isNull(), "test").otherwise("train"))
    features = model.feature_frame(rows, cutoff=150)
    scores, auc = model.fit_and_score(features)
    assert auc is not None and auc > 0.95
    folds = {r[0]: r[1] for r in scores.groupBy("fold").count().collect()}
    assert set(folds) == {"validation", "unlabelled"} and sum(folds.values()) == rows.where("day_index > 150").count()


def test_all_columns_are_inputs_except_those_that_tell_the_time(spark):
    # Made-up rows with a NULL number and a NULL text.
    rows = spark.createDataFrame(
        [(1, 90, "train", 1, 2, 5.0, None, "x"), (2, 95, "test", None, 160, None, True, None)],
        "TransactionID long, TransactionDT long, dataset_split string, isFraud smallint, day_index int, V1 double, "
        "has_identity boolean, DeviceInfo string")
    got = {r["TransactionID"]: r for r in model.feature_frame(rows, cutoff=150).collect()}
    assert [got[1]["numbers"].toArray().tolist(), got[1]["missing"].toArray().tolist()] == [[5.0, 0.0], [0.0, 1.0]]
    assert [got[2]["numbers"].toArray().tolist(), got[2]["missing"].toArray().tolist()] == [[0.0, 1.0], [1.0, 0.0]]
    assert (got[1]["fold"], got[2]["fold"], got[1]["weight"]) == ("fit", "unlabelled", 1.0)
    assert [v for k, v in got[1].asDict().items() if k.startswith("t_")] == ["x"]
