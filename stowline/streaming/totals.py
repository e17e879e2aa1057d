"""Streaming aggregations over the full history. There is no watermark, so late rows are never dropped.

High-cardinality aggregates use Spark's state store. Per-category aggregates have few keys, so their
target table serves as the state; this allows pre-aggregating a batch's hot keys before the products join.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from stowline.functions.categories import category_key, is_category_present
from stowline.functions.numbers import EXACT_DECIMAL, exact_sum, to_utc_date
from stowline.model.features import TRAINING_SCHEMA, build_training_rows_from_activity
from stowline.operators import pairs, updates
from stowline.operators.joins import join_skewed
from stowline.operators.placement import filter_pending
from stowline.operators.skew import has_hot_key
from stowline.operators.warehouses import filter_unaccepted
from stowline.sources.schemas import DATE, INT, LONG, PAIR_KEYS, TEXT, schema_of
from stowline.sources.tables import Tables
from stowline.sources.written import TableSpec, VersionedTable
from stowline.streaming.runner import StreamRun

SALES_TOTALS = TableSpec(
    PAIR_KEYS,
    schema_of(
        warehouse_id=LONG, product_id=LONG, sale_count=LONG, units_sold=EXACT_DECIMAL
    ),
)
TRAINING_SET = TableSpec(PAIR_KEYS, TRAINING_SCHEMA)
WAITING_TIMES = TableSpec(
    ["receipt_id"],
    schema_of(receipt_id=LONG, update_id=LONG, warehouse_id=LONG, days_waited=INT),
)
DAILY_INTAKE = TableSpec(
    ["received_on", "category"],
    schema_of(
        received_on=DATE,
        category=TEXT,
        receipt_count=LONG,
        pending_count=LONG,
        units=EXACT_DECIMAL,
    ),
)
CATEGORY_ALERTS = TableSpec(
    ["category"],
    schema_of(
        category=TEXT,
        receipt_count=LONG,
        units=EXACT_DECIMAL,
        first_receipt_id=LONG,
        oldest_on=DATE,
    ),
)


def maintain_sales_totals(
    sales: DataFrame, target_dir: str, run: StreamRun
) -> VersionedTable:
    """Maintain the sale count and units sold for each warehouse-product pair."""
    target = VersionedTable(sales.sparkSession, target_dir, SALES_TOTALS)
    run.upsert_totals(_aggregate_sales(sales), target)
    return target


@contextmanager
def running_sales_totals(
    sales: DataFrame, target_dir: str, run: StreamRun
) -> Iterator[Callable[[], VersionedTable]]:
    """Process all available sales and, if polling, keep the stream running until the context exits.

    Yields a function that returns the current totals, or raises if the streaming query has failed.
    """
    writer = maintain_sales_totals(sales, target_dir, replace(run, poll=None))
    reader = VersionedTable(sales.sparkSession, target_dir, SALES_TOTALS)
    with (
        run.upserting_totals(_aggregate_sales(sales), writer)
        if run.poll
        else nullcontext()
    ) as query:

        def get_current_totals() -> VersionedTable:
            if query and (error := query.exception()):
                raise error
            return reader.refresh()

        yield get_current_totals


def totals_as_sales(
    totals: VersionedTable, among: DataFrame | None = None
) -> DataFrame:
    """Return the stored totals in the sales table's format, one row per pair, for the scoring jobs."""
    return totals.read(among).select(*PAIR_KEYS, col("units_sold").alias("quantity"))


def maintain_training_rows(
    receipts: DataFrame,
    sales: DataFrame,
    tables: Tables,
    target_dir: str,
    run: StreamRun,
) -> VersionedTable:
    """Maintain the training set. A pair's sales are held in state until its first receipt arrives."""
    target = VersionedTable(tables.spark, target_dir, TRAINING_SET)
    activity = pairs.aggregate_pair_facts(
        pairs.sales_facts(sales), pairs.receipt_facts(receipts)
    )

    def add_features(changed_pairs: DataFrame) -> DataFrame:
        filtered_tables = tables.replace(
            capacities=tables.capacities.join(changed_pairs, PAIR_KEYS, "left_semi"),
            inventory=tables.inventory.join(changed_pairs, PAIR_KEYS, "left_semi"),
        )
        return build_training_rows_from_activity(changed_pairs, filtered_tables)

    run.upsert_totals(activity.where(col("receipt_count") > 0), target, add_features)
    return target


def maintain_waiting_times(
    receipts: DataFrame, requests: DataFrame, target_dir: str, run: StreamRun
) -> VersionedTable:
    """Maintain each pending receipt's first update and the days from delivery until it was issued.

    Both streams are unioned into one aggregation, which holds one state row per receipt regardless
    of the number of updates; a stream-stream join would have to keep every update in state.
    """
    target = VersionedTable(receipts.sparkSession, target_dir, WAITING_TIMES)
    events = pairs.union_by_name(
        filter_pending(receipts).select(
            "receipt_id", "received_on", lit(True).alias("booked")
        ),
        updates.usable(requests).select("receipt_id", updates.request().alias("first")),
    )
    waiting_times = (
        events.groupBy("receipt_id")
        .agg(*(F.min(name).alias(name) for name in ("booked", "received_on", "first")))
        .where(col("booked") & col("first").isNotNull())
        .select(
            "receipt_id",
            "first.update_id",
            "first.warehouse_id",
            datediff(to_utc_date("first.issued_at"), "received_on").alias(
                "days_waited"
            ),
        )
    )
    run.upsert_totals(waiting_times, target)
    return target


def maintain_daily_intake(
    receipts: DataFrame, products: DataFrame, target_dir: str, run: StreamRun
) -> VersionedTable:
    """Maintain receipt counts and units per delivery date and lowercased category."""
    target = VersionedTable(receipts.sparkSession, target_dir, DAILY_INTAKE)
    agg_funcs = {"receipt_count": F.sum, "pending_count": F.sum, "units": F.sum}
    categories = products.drop("name").withColumn(
        "category", category_key(col("category"))
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        df = batch.withColumn("pending", col("warehouse_id").isNull())
        is_hot = has_hot_key(
            df, ["product_id"], summed_by=["product_id", "received_on"]
        )
        # Only hot keys have enough receipts per day for pre-aggregation to justify the extra shuffle.
        hot_key_totals = _aggregate_daily_intake(df.where(is_hot), "product_id")
        partial_totals = pairs.union_by_name(
            join_skewed(hot_key_totals, categories.where(is_hot), "product_id", "left"),
            _aggregate_daily_intake(
                df.where(~is_hot).join(categories, "product_id", "left"), "category"
            ),
        )
        _upsert_totals(target, partial_totals.fillna("", "category"), agg_funcs, tag)

    dated_receipts = receipts.where(col("received_on").isNotNull()).drop("receipt_id")
    run.for_each_batch(dated_receipts, target, process_batch)
    return target


def maintain_category_alerts(
    receipts: DataFrame, tables: Tables, target_dir: str, run: StreamRun
) -> VersionedTable:
    """Maintain one alert per category that has pending receipts and that no warehouse accepts."""
    target = VersionedTable(tables.spark, target_dir, CATEGORY_ALERTS)
    agg_funcs = {
        "receipt_count": F.sum,
        "units": F.sum,
        "first_receipt_id": F.min,
        "oldest_on": F.min,
    }
    categorized_products = tables.products.where(is_category_present(col("category")))
    unaccepted_products = filter_unaccepted(categorized_products, tables.warehouses)

    def process_batch(batch: DataFrame, tag: str) -> None:
        product_totals = batch.groupBy("product_id").agg(
            count("*").alias("receipt_count"),
            exact_sum("quantity").alias("units"),
            F.min("receipt_id").alias("first_receipt_id"),
            F.min("received_on").alias("oldest_on"),
        )
        _upsert_totals(
            target,
            product_totals.join(unaccepted_products, "product_id"),
            agg_funcs,
            tag,
        )

    run.for_each_batch(filter_pending(receipts), target, process_batch)
    return target


def _aggregate_sales(sales: DataFrame) -> DataFrame:
    agg_exprs = count("*").alias("sale_count"), exact_sum("quantity").alias(
        "units_sold"
    )
    return pairs.drop_null_ids(sales).groupBy(*PAIR_KEYS).agg(*agg_exprs)


def _aggregate_daily_intake(receipts: DataFrame, group_col: str) -> DataFrame:
    return receipts.groupBy(group_col, "received_on").agg(
        count("*").alias("receipt_count"),
        count_if("pending").alias("pending_count"),
        exact_sum("quantity").alias("units"),
    )


def _upsert_totals(
    target: VersionedTable,
    partial_totals: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    tag: str,
) -> None:
    """Merge a batch's partial totals with the stored totals and upsert the affected keys."""
    batch_totals = partial_totals.select(
        *target.schema.names, lit(True).alias("touched")
    )
    merged = (
        pairs.union_by_name(batch_totals, target.read())
        .groupBy(*target.key)
        .agg(
            F.max("touched").alias("touched"),
            *(func(name).alias(name) for name, func in agg_funcs.items()),
        )
    )
    target.upsert(merged.where("touched"), tag)
