"""Assignment job: assign warehouses to receipts, by model or by request, and update the ledger."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from stowline.functions import capacity
from stowline.functions.capacity import LIMIT_PERCENT
from stowline.jobs.reporting import describe, status_counts
from stowline.model.features import build_candidate_rows
from stowline.model.forest import PlacementModel
from stowline.model.store import load_model
from stowline.operators import placement
from stowline.operators.joins import prefilter_by_keys
from stowline.operators.placement import ASSIGNED, NO_ACCEPTING_WAREHOUSE
from stowline.operators.updates import updated_receipts
from stowline.sources.files import read_parquet
from stowline.sources.schemas import LEDGER_REPORTS
from stowline.sources.scratch import materialize
from stowline.sources.tables import Tables
from stowline.sources.written import VersionedTable, open_ledger

log = logging.getLogger(__name__)

ASSIGN_TAG = "assign"


@dataclass(frozen=True)
class AssignmentResult:
    """Result of an assignment run. ``stored`` holds each receipt's outcome and rejected offers."""

    stored: DataFrame
    products: DataFrame
    counts: dict[str, int]

    @property
    def rows(self) -> DataFrame:
        """One row per pending receipt, with ``status``, ``warehouse_id`` and ``score``."""
        return self.stored.drop("refused")

    def placed(self) -> DataFrame:
        return self.rows.where(col("status") == ASSIGNED)

    def refusals(self) -> DataFrame:
        """Return score and reasons for each receipt and accepting warehouse that lacks capacity."""
        renames = {"warehouse_id": "chosen_warehouse_id", "score": "chosen_score"}
        max_units = col("max_units")
        stock = col("stock")
        quantity = col("quantity")
        capacity_columns = {
            "occupancy": capacity.occupancy_after_delivery(max_units, stock, quantity),
            "free_space": capacity.free_space(max_units, stock),
            "reasons": capacity.format_rejection_reasons(max_units, stock, quantity),
        }
        exploded = self.stored.withColumnsRenamed(renames).select(
            "*", inline("refused")
        )
        return exploded.withColumns(capacity_columns).to(LEDGER_REPORTS["refusals"])

    def alerts(self) -> DataFrame:
        """Return each ``category`` that no warehouse accepts and its pending ``receipt_count``."""
        blocked = self.stored.where(col("status") == NO_ACCEPTING_WAREHOUSE).select(
            "product_id"
        )
        product_counts = blocked.groupBy("product_id").count()
        with_category = product_counts.join(
            prefilter_by_keys(self.products, blocked), "product_id"
        )
        return with_category.groupBy("category").agg(
            F.sum("count").alias("receipt_count")
        )

    def reports(self) -> dict[str, DataFrame]:
        return {
            "decisions": self.rows,
            "refusals": self.refusals(),
            "alerts": self.alerts(),
        }

    def announce(self, report_dir: str) -> None:
        """Log the report location, and warn if there are any alerts."""
        log.info("Wrote the decisions and refusals to %s", report_dir)
        if num_blocked := self.counts.get(NO_ACCEPTING_WAREHOUSE):
            path = f"{report_dir}/alerts"
            num_alerts = read_parquet(
                self.stored.sparkSession, LEDGER_REPORTS["alerts"], path
            ).count()
            message = "No warehouse accepts %d categories, and %d receipts wait for one; see %s"
            log.warning(message, num_alerts, num_blocked, path)


def assign(
    tables: Tables, model_dir: str, ledger_dir: str, percent: int = LIMIT_PERCENT
) -> tuple[VersionedTable, AssignmentResult]:
    """Assign the ledger's pending receipts with the saved model. Unassignable ones stay pending.

    The model is loaded before anything is written. The assignments are committed atomically with
    the ``decisions``, ``refusals`` and ``alerts`` reports.
    """
    model = load_model(tables.spark, model_dir)
    ledger = open_ledger(ledger_dir, tables.receipts)
    result = assign_receipts(
        placement.filter_pending(ledger.read()), tables, model, percent
    )
    already_reported = ledger.commits[-1].tag == ASSIGN_TAG
    if ASSIGNED in result.counts or (result.counts and not already_reported):
        ledger.upsert(result.placed(), ASSIGN_TAG, **result.reports())
        result.announce(ledger.commits[-1].folder)
    return ledger, result


def assign_receipts(
    pending: DataFrame,
    tables: Tables,
    model: PlacementModel,
    percent: int = LIMIT_PERCENT,
) -> AssignmentResult:
    """Compute and materialize one decision per pending receipt, and log the status counts."""
    scored = model.score(build_candidate_rows(tables, pending))
    offers = placement.build_offers(
        scored, "score", "max_units", "stock", percent=percent
    )
    decisions = placement.select_best_offer(
        placement.with_offers(pending, tables, offers)
    )
    rejected_offers = F.filter("offers", lambda offer: col("quantity") > offer["room"])
    materialized = materialize(
        decisions.withColumn("refused", rejected_offers).drop("offers"), "decided"
    )
    counts = status_counts(materialized)
    log.info("%d receipts pending: %s", sum(counts.values()), describe(counts))
    return AssignmentResult(materialized, tables.products, counts)


def apply_updates(
    ledger: VersionedTable, updates: DataFrame, tag: str = ""
) -> DataFrame:
    """Upsert each receipt's latest requested warehouse and return the rows written.

    Idempotent: a rerun writes no rows. Receipts whose warehouse changes are recorded in the
    ``moves`` report for the posting job.
    """
    affected = ledger.read(among=updates.select("receipt_id"))
    changes = materialize(updated_receipts(affected, updates), "changes")
    if changes.isEmpty():
        log.info("The receipts reflect all of the updates already")
    else:
        ledger.upsert(changes, tag, moves=changes.where("changed"))
        log.info("Wrote the updated receipts to %s", ledger.commits[-1].folder)
    return changes
