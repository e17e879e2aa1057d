"""Ranking job: train a ranker on past warehouse choices and rank warehouses for unseen receipts."""

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from stowline.model.ranker import ChoiceRanker
from stowline.sources.scratch import materialize
from stowline.sources.tables import Tables

log = logging.getLogger(__name__)


def train_and_rank(
    tables: Tables, model_dir: str, cutoff_date: datetime.date
) -> DataFrame:
    """Fit and save a ranker on receipts before the cutoff, then apply it to later and pending ones.

    ``is_actual`` flags the warehouse a later receipt was assigned to; it is null for pending ones.
    """
    ChoiceRanker.fit(tables, cutoff_date).save(tables.spark, model_dir)
    unseen = tables.receipts.where(
        isnull("warehouse_id") | (col("received_on") >= cutoff_date)
    )
    ranker = ChoiceRanker.load(tables.spark, model_dir)
    ranked = ranker.rank(unseen.withColumnRenamed("warehouse_id", "actual"), tables)
    is_actual = (col("warehouse_id") == col("actual")).alias("is_actual")
    ranked = ranked.select("receipt_id", "warehouse_id", "score", "choice", is_actual)
    ranked = materialize(ranked, "ranking")
    actuals = ranked.where("is_actual")
    num_evaluated, top1_hits = actuals.agg(
        count("*"), count_if(actuals.choice == 1)
    ).first()
    message = "The real warehouse is ranked first for %.1f%% of %d later receipts"
    log.info(message, 100 * top1_hits / max(num_evaluated, 1), num_evaluated)
    return ranked
