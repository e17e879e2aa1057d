"""Classification metrics computed from the confusion matrix of true and predicted warehouses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, when

from stowline.functions.numbers import safe_divide

MACRO, WEIGHTED = "macro", "weighted"


def is_correct() -> Column:
    return col("warehouse_id") == col("predicted_warehouse_id")


def confusion_counts(predictions_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per observed ``(warehouse_id, predicted_warehouse_id)`` pair."""
    return predictions_df.groupBy("warehouse_id", "predicted_warehouse_id").agg(
        count("*").alias("row_count")
    )


def class_report(confusion_df: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 per ``label``, treating 0/0 as 0.

    The report has one row for each warehouse that appears as a true or predicted class, plus the
    ``macro`` and ``weighted`` averages. Weighted recall equals accuracy.
    """
    row_count = col("row_count")
    correct_count = when(is_correct(), row_count).otherwise(0)
    zero = lit(0).cast("long")
    # Unpivot each confusion matrix entry into one row for its true class and one for its predicted.
    class_rows = stack(
        lit(2),
        "warehouse_id",
        row_count,
        zero,
        correct_count,
        "predicted_warehouse_id",
        zero,
        row_count,
        zero,
    )
    count_cols = ["support", "predicted", "correct"]
    sums = [F.sum(name).alias(name) for name in count_cols]
    per_class_df = (
        confusion_df.select(class_rows.alias("class_id", *count_cols))
        .groupBy("class_id")
        .agg(*sums)
    )

    # Each class contributes to its own report row and to both averages.
    one = lit(1).cast("long")
    class_label = col("class_id").cast("string")
    report_rows = stack(
        lit(3), class_label, one, lit(MACRO), one, lit(WEIGHTED), "support"
    )
    scores = {
        "precision_score": safe_divide("correct", "predicted"),
        "recall_score": safe_divide("correct", "support"),
        "f1_score": safe_divide(2 * col("correct"), col("support") + col("predicted")),
    }
    weighted_means = [
        safe_divide(F.sum(score * col("weight")), F.sum("weight")).alias(name)
        for name, score in scores.items()
    ]
    return (
        per_class_df.where(col("class_id").isNotNull())
        .select(*count_cols, report_rows.alias("label", "weight"))
        .groupBy("label")
        .agg(*sums, *weighted_means)
    )
