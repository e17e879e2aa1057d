"""First come, first served placement, in which every assigned receipt reserves capacity.

Products are independent, so each product's queue is allocated separately. Within a queue every
decision depends on the previous ones, but a hot product's queue is too long for one task. Such a
queue is split into blocks that are allocated speculatively in parallel, each from an estimate of
its opening stock. Each block also reports the range of opening stock for which its decisions stay
the same. A sequential scan of these small reports identifies the valid blocks and refines the
estimates for the rest. Once all blocks are valid, the result is identical to sequential allocation.

An iteration usually resolves everything up to the next warehouse that fills up, so only a few are
needed. Convergence is slower when a few units of leftover capacity keep changing decisions. The
retry budget then shrinks too, which bounds total work to a constant multiple of the queue length.
"""

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    get,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
)

from stowline.functions import capacity
from stowline.functions.numbers import LONG_MAX, LONG_MIN, integer_divide
from stowline.operators import placement
from stowline.operators.joins import join_skewed
from stowline.operators.numbering import number_within_group
from stowline.operators.sizing import task_count
from stowline.sources.scratch import materialize
from stowline.sources.tables import Tables

BLOCK_ROWS = 10_000

_BLOCK_KEYS = ["product_id", "block"]


class AllocationResult(NamedTuple):
    """Result of allocating a block. The first two lists are indexed by receipt, the rest by offer.

    ``cartons`` is the greatest common divisor of the positive quantities allocated to each offer.
    """

    choices: list[int | None]
    stocks_after: list[int | None]
    closing: list[int]
    lowest_opening: list[int]
    highest_opening: list[int]
    cartons: list[int]


def reserve_capacity(
    receipts: DataFrame,
    tables: Tables,
    scored_candidates: DataFrame,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Allocate in ``receipt_id`` order, returning ``status``, ``warehouse_id``, ``stock_after``."""
    candidates = scored_candidates.withColumn(
        "limit", capacity.max_allowed_stock(col("max_units"))
    )
    product_offers = materialize(
        placement.build_offers(candidates, "limit", "stock"), "offers"
    )
    receipts = receipts.select("receipt_id", "product_id", "quantity")
    validated = placement.with_offers(receipts, tables, product_offers).drop("offers")
    validated = materialize(validated, "screened")

    eligible = validated.where(col("obstacle").isNull()).drop("obstacle")
    allocated_blocks = _allocate_blocks(
        _build_blocks_with_opening_stock(eligible, product_offers, block_rows)
    )
    receipt_ids = col("queue.receipt_id").alias("receipt_id")
    outcomes = arrays_zip(receipt_ids, "choices", "stocks_after")
    warehouse_id = get("offers.warehouse_id", col("choices").cast("int"))
    allocations = allocated_blocks.select("offers", inline(outcomes)).select(
        "receipt_id",
        placement.capacity_status(warehouse_id).alias("status"),
        warehouse_id.alias("warehouse_id"),
        col("stocks_after").alias("stock_after"),
    )
    rejected = validated.where(col("obstacle").isNotNull()).select(
        "receipt_id", col("obstacle").alias("status")
    )
    return allocations.unionByName(rejected, allowMissingColumns=True)


def allocate_first_fit(
    quantities: list[int], limits: list[int | None], opening: list[int]
) -> AllocationResult:
    """Allocate each quantity in order to the first offer it fits. Null limits mean no capacity."""
    num_offers = len(limits)
    result = AllocationResult(
        [],
        [],
        list(opening),
        [LONG_MIN] * num_offers,
        [LONG_MAX] * num_offers,
        [0] * num_offers,
    )
    _, _, stock, min_opening, max_opening, carton_sizes = result
    for quantity in quantities:
        chosen_idx = None
        for offer_idx, limit in enumerate(limits):
            if limit is None:
                if quantity > 0:
                    continue
            elif (headroom := limit - stock[offer_idx] - quantity) < 0:
                min_opening[offer_idx] = max(
                    min_opening[offer_idx], opening[offer_idx] + headroom + 1
                )
                continue
            else:
                max_opening[offer_idx] = min(
                    max_opening[offer_idx], opening[offer_idx] + headroom
                )
            chosen_idx = offer_idx
            stock[offer_idx] += quantity
            carton_sizes[offer_idx] = math.gcd(
                carton_sizes[offer_idx], max(quantity, 0)
            )
            break
        result.choices.append(chosen_idx)
        result.stocks_after.append(None if chosen_idx is None else stock[chosen_idx])
    return result


def chained(reports: pa.Table) -> pa.Table:
    """Propagate stock through one product's blocks in order, and flag the blocks to retry.

    ``progress`` carries the number of resolved blocks and the retry budget to the next iteration.
    """
    reports = reports.sort_by("block")
    stock = reports["opening"][0].as_py()
    opening_stocks, invalid_blocks = [], []
    for block_idx, report in enumerate(reports.to_pylist()):
        ranges = zip(
            report["lowest_opening"], stock, report["highest_opening"], strict=True
        )
        is_valid = all(lower <= units <= upper for lower, units, upper in ranges)
        opening_stocks.append(stock)
        invalid_blocks += [] if is_valid else [block_idx]
        stock = [
            _estimate_closing_stock(report, offer_idx, units, is_valid)
            for offer_idx, units in enumerate(stock)
        ]

    num_resolved = min(invalid_blocks, default=len(reports))
    prev_resolved, retry_budget = reports["progress"][0].as_py() or (
        0,
        2 * len(reports),
    )
    retry_budget = max(retry_budget * 3 // 4, 4 * (num_resolved - prev_resolved))
    retry_blocks = set(invalid_blocks[:retry_budget])
    long_array_type = pa.list_(pa.int64())
    return (
        reports.drop_columns("progress")
        .append_column(
            "progress",
            pa.array([(num_resolved, retry_budget)] * len(reports), long_array_type),
        )
        .append_column("handed_over", pa.array(opening_stocks, long_array_type))
        .append_column(
            "retry",
            pa.array([block_idx in retry_blocks for block_idx in range(len(reports))]),
        )
    )


def _build_blocks_with_opening_stock(
    eligible: DataFrame, product_offers: DataFrame, block_rows: int
) -> DataFrame:
    """Split all queues into blocks of bounded size, each with its exact ``opening`` stock."""
    queue_lengths = eligible.groupBy("product_id").count()
    max_length = queue_lengths.agg(F.max("count")).first()[0] or 0
    if max_length <= block_rows:
        return _collect_blocks(eligible.withColumn("block", lit(0)), product_offers)

    # The square root keeps both the block size and the number of reports per queue small.
    block_rows = max(block_rows, math.isqrt(max_length))
    hot_products = materialize(
        queue_lengths.where(col("count") > block_rows).select("product_id"), "busy"
    )
    cold_rows = join_skewed(
        eligible, hot_products, "product_id", "left_anti"
    ).withColumn("block", lit(0))
    hot_rows = number_within_group(
        join_skewed(eligible, hot_products, "product_id", "left_semi"),
        ["product_id"],
        "receipt_id",
        "turn",
    ).withColumn("block", integer_divide(col("turn") - 1, block_rows))
    blocks = materialize(
        _collect_blocks(
            hot_rows.repartition(task_count(hot_rows), *_BLOCK_KEYS), product_offers
        ),
        "blocks",
    )
    return _collect_blocks(cold_rows, product_offers).unionByName(
        _resolve_opening_stock(blocks)
    )


def _collect_blocks(rows: DataFrame, product_offers: DataFrame) -> DataFrame:
    """Return one row per block, with its sorted ``queue`` and current stock as ``opening``."""
    queue = sort_array(collect_list(struct("receipt_id", "quantity"))).alias("queue")
    blocks = join_skewed(
        rows.groupBy(*_BLOCK_KEYS).agg(queue), product_offers, "product_id"
    )
    return blocks.withColumn("opening", col("offers.stock"))


def _resolve_opening_stock(blocks: DataFrame) -> DataFrame:
    """Iterate until each block's ``opening`` stock equals the previous block's closing stock."""

    def update_opening_stock(block_states: DataFrame) -> DataFrame:
        openings = block_states.select(
            *_BLOCK_KEYS, "progress", col("handed_over").alias("opening")
        )
        return blocks.drop("opening").join(openings, _BLOCK_KEYS)

    def build_reports(pending_blocks: DataFrame) -> DataFrame:
        report_cols = [
            "opening",
            "closing",
            "lowest_opening",
            "highest_opening",
            "cartons",
        ]
        median = get(sort_array("queue.quantity"), shiftright(size("queue"), 1))
        return _allocate_blocks(pending_blocks).select(
            *_BLOCK_KEYS,
            *report_cols,
            "progress",
            col("offers.limit").alias("limits"),
            size("queue").alias("receipts"),
            median.alias("usual_quantity"),
        )

    reports = build_reports(
        blocks.withColumn("progress", lit(None).cast("array<long>"))
    )
    schema = (
        f"{reports.schema.toNullable().toDDL()}, handed_over array<long>, retry boolean"
    )
    while True:
        propagated = materialize(
            reports.groupBy("product_id").applyInArrow(chained, schema), "chain"
        )
        to_retry = propagated.where("retry")
        if to_retry.isEmpty():
            return update_opening_stock(propagated).drop("progress")
        reused_reports = propagated.where(~col("retry")).select(*reports.columns)
        reports = reused_reports.unionByName(
            build_reports(update_opening_stock(to_retry))
        )


def _allocate_blocks(blocks: DataFrame) -> DataFrame:
    """Run first-fit allocation on each block and add the ``AllocationResult`` fields as columns."""

    @arrow_udf(", ".join(f"{name} array<long>" for name in AllocationResult._fields))
    def allocate_batch(
        quantities: pa.Array, limits: pa.Array, openings: pa.Array
    ) -> pa.Array:
        results = [
            allocate_first_fit(*(values.as_py() for values in block))
            for block in zip(quantities, limits, openings, strict=True)
        ]
        return pa.array(
            results,
            pa.struct([(n, pa.list_(pa.int64())) for n in AllocationResult._fields]),
        )

    allocation = allocate_batch("queue.quantity", "offers.limit", "opening")
    return blocks.withColumn("service", allocation).select(*blocks.columns, "service.*")


def _estimate_closing_stock(
    report: dict, offer_idx: int, units: int, is_valid: bool
) -> int:
    """Estimate an offer's closing stock from opening stock ``units``; exact for a valid block."""
    opening, closing, limit = (
        report[name][offer_idx] for name in ("opening", "closing", "limits")
    )
    shifted_closing = units + closing - opening
    if is_valid or limit is None:
        return shifted_closing
    # A narrowly rejected delivery means the warehouse filled up, so opening stock barely matters.
    if opening - report["lowest_opening"][offer_idx] < report["usual_quantity"]:
        # Only the remainder modulo the carton size carries over, as whole cartons cannot change it.
        carton_size = report["cartons"][offer_idx] or 1
        closing += (limit - closing) % carton_size - (
            limit - shifted_closing
        ) % carton_size
        return min(closing, units + report["usual_quantity"] * report["receipts"])
    return min(shifted_closing, max(limit, units))
