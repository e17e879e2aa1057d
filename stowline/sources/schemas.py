"""Schemas of the input tables and of the reports that jobs write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stowline.functions.numbers import EXACT_DECIMAL

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Composite key of capacities, inventory, sales totals and model rows.
PAIR_KEYS = ["product_id", "warehouse_id"]
# Delivery fields parsed from a document, also used as the deduplication key for deliveries.
DELIVERY_KEYS = ["product_id", "quantity", "received_on"]


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "products": schema_of(product_id=LONG, name=TEXT, category=TEXT),
    "warehouses": schema_of(warehouse_id=LONG, accepted_categories=TEXT),
    "warehouse_lists": schema_of(
        warehouse_id=LONG, accepted_categories=ArrayType(TEXT)
    ),
    "capacities": schema_of(
        warehouse_id=LONG, product_id=LONG, max_units=LONG, min_units=LONG
    ),
    "inventory": schema_of(warehouse_id=LONG, product_id=LONG, quantity=LONG),
    "sales_history": schema_of(warehouse_id=LONG, product_id=LONG, quantity=LONG),
    "receipts": schema_of(
        receipt_id=LONG,
        product_id=LONG,
        quantity=LONG,
        received_on=DATE,
        warehouse_id=LONG,
    ),
    "assignment_updates": schema_of(
        update_id=LONG, receipt_id=LONG, warehouse_id=LONG, issued_at=TIMESTAMP
    ),
    "receipt_files": schema_of(path=TEXT, modified_at=TIMESTAMP, content=BinaryType()),
    "receipt_texts": schema_of(path=TEXT, text=TEXT),
}

# Tables stored in the operational database.
CORE_TABLES = [
    "products",
    "warehouses",
    "capacities",
    "inventory",
    "sales_history",
    "receipts",
]

LEDGER_REPORTS = {
    "rejected": schema_of(path=TEXT, status=TEXT),
    "decisions": schema_of(
        receipt_id=LONG, status=TEXT, warehouse_id=LONG, score=DOUBLE
    ),
    "refusals": schema_of(
        receipt_id=LONG,
        warehouse_id=LONG,
        product_id=LONG,
        quantity=LONG,
        path=TEXT,
        occupancy=DOUBLE,
        free_space=EXACT_DECIMAL,
        reasons=TEXT,
        score=DOUBLE,
        status=TEXT,
        chosen_warehouse_id=LONG,
        chosen_score=DOUBLE,
    ),
    "alerts": schema_of(category=TEXT, receipt_count=LONG),
    "moves": schema_of(
        receipt_id=LONG,
        product_id=LONG,
        quantity=LONG,
        former_warehouse_id=LONG,
        warehouse_id=LONG,
    ),
}
