"""Declared specs of the ten raw sources and the control tables.

Every raw ("bronze") table holds its business columns as the file's text,
followed by four lineage columns.  The spec records, per source, the silver
type of each column, the columns a row must fill, and the key that keeps
the latest load.  Nothing is inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = "string"
DATE = "date"
INT = "int"
DEC = "dec"  # decimal(20,4), the warehouse's money and quantity type

DECIMAL = T.DecimalType(20, 4)

LINEAGE = ("_source_file", "_source_platform", "_ingested_at", "_batch_id")

LINEAGE_FIELDS = [
    T.StructField("_source_file", T.StringType()),
    T.StructField("_source_platform", T.StringType()),
    T.StructField("_ingested_at", T.TimestampNTZType()),
    T.StructField("_batch_id", T.StringType()),
]


@dataclass(frozen=True)
class RawSpec:
    """One raw source: its columns with their silver types and its rules."""

    table: str
    silver: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    dedup_key: tuple[str, ...] | None
    blank_is_null: tuple[str, ...] = ()
    keep_source_file: bool = False
    profile_key: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    def raw_schema(self) -> T.StructType:
        """Bronze schema: every business column is text, then lineage."""
        fields = [T.StructField(name, T.StringType()) for name in self.names]
        return T.StructType(fields + LINEAGE_FIELDS)


def _cols(text: str) -> tuple[tuple[str, str], ...]:
    out = []
    for item in text.split():
        name, _, kind = item.partition(":")
        out.append((name, kind or STRING))
    return tuple(out)


SALES = RawSpec(
    table="sales_transactions",
    silver="stg_sales_transactions",
    columns=_cols(
        "order_id order_date:date order_month:int order_quarter:int order_year:int "
        "customer_id region province channel employee_id product_id product_category "
        "quantity:dec unit_price:dec discount_pct:dec discount_amount:dec gross_amount:dec "
        "net_amount:dec delivery_status payment_method payment_status"),
    required=("order_id", "order_date", "product_id"),
    dedup_key=("order_id", "product_id"),
    keep_source_file=True,
    profile_key=("order_id", "product_id"),
)

TARGET_PLAN = RawSpec(
    table="sales_target_plan_raw",
    silver="stg_sales_targets_versioned",
    columns=_cols(
        "plan_version version_date:date effective_from:date effective_to:date employee_id "
        "employee_name region team year:int month:int target_revenue:dec target_quantity:dec "
        "target_new_customers:dec"),
    required=("employee_id", "year", "month"),
    dedup_key=None,
    blank_is_null=("plan_version",),
    keep_source_file=True,
    profile_key=("employee_id", "year", "month", "plan_version"),
)

CUSTOMERS = RawSpec(
    table="customer_master",
    silver="stg_customers",
    columns=_cols(
        "customer_id customer_name customer_type channel province region address phone "
        "tax_code join_date:date credit_limit:dec status"),
    required=("customer_id",),
    dedup_key=("customer_id",),
    profile_key=("customer_id",),
)

PRODUCTS = RawSpec(
    table="product_master",
    silver="stg_products",
    columns=_cols(
        "product_id product_name category sub_category unit unit_price:dec cost_price:dec "
        "weight_gram:dec status launch_date:date"),
    required=("product_id",),
    dedup_key=("product_id",),
    profile_key=("product_id",),
)

DISTRIBUTOR_ORDERS = RawSpec(
    table="distributor_orders",
    silver="stg_distributor_orders",
    columns=_cols(
        "order_id order_date:date order_month:int order_quarter:int distributor_id region "
        "channel product_id product_category qty_ordered:dec qty_delivered:dec "
        "fill_rate_pct:dec unit_price_list:dec distributor_price:dec gross_amount:dec "
        "delivered_amount:dec expected_delivery_date:date actual_delivery_date:date "
        "ontime_delivery delivery_status payment_terms"),
    required=("order_id",),
    dedup_key=("order_id",),
    profile_key=("order_id",),
)

DISTRIBUTORS = RawSpec(
    table="distributor_master",
    silver="stg_distributor_master",
    columns=_cols(
        "distributor_id distributor_name tier channel province region contact_person phone "
        "email tax_code join_date:date credit_limit:dec status assigned_supervisor_id"),
    required=("distributor_id",),
    dedup_key=("distributor_id",),
    profile_key=("distributor_id",),
)

EMPLOYEES = RawSpec(
    table="employee_master",
    silver="stg_employees",
    columns=_cols(
        "employee_id full_name gender date_of_birth:date join_date:date position region team "
        "email phone status version effective_date:date resign_date:date transfer_note"),
    required=("employee_id",),
    dedup_key=None,
    blank_is_null=("version",),
    profile_key=("employee_id", "version"),
)

TERRITORIES = RawSpec(
    table="territory_mapping",
    silver="stg_territory_mapping",
    columns=_cols(
        "territory_id employee_id customer_id region team effective_date:date "
        "expiry_date:date version"),
    required=("territory_id",),
    dedup_key=None,
    blank_is_null=("version",),
    profile_key=("territory_id",),
)

RETURNS = RawSpec(
    table="return_transactions",
    silver="stg_return_transactions",
    columns=_cols(
        "return_id original_order_id return_date:date return_month:int customer_id "
        "employee_id product_id region province return_quantity:dec unit_price:dec "
        "return_amount:dec return_reason status"),
    required=("return_id",),
    dedup_key=("return_id",),
    profile_key=("return_id",),
)

PROMOTIONS = RawSpec(
    table="promotion_program",
    silver="stg_promotion_program",
    columns=_cols(
        "promotion_id promotion_name promotion_type target_channel target_region "
        "start_date:date end_date:date applicable_products discount_pct:dec "
        "min_order_quantity:dec budget_vnd:dec actual_cost_vnd:dec status created_by "
        "program_name"),
    required=("promotion_id",),
    dedup_key=("promotion_id",),
    profile_key=("promotion_id",),
)

# The ten sources, in the order the silver layer is built.
SILVER_ORDER = (SALES, CUSTOMERS, PRODUCTS, EMPLOYEES, DISTRIBUTORS, DISTRIBUTOR_ORDERS,
                TARGET_PLAN, TERRITORIES, PROMOTIONS, RETURNS)

# File prefixes of the drop and the raw table each one feeds.
PREFIX_ROUTES = {
    "SRC01": SALES,
    "SRC02": TARGET_PLAN,
    "SRC03": CUSTOMERS,
    "SRC04": PRODUCTS,
    "SRC05": DISTRIBUTOR_ORDERS,
    "SRC06": DISTRIBUTORS,
    "SRC07": EMPLOYEES,
    "SRC08": TERRITORIES,
    "SRC09": RETURNS,
    "SRC10": PROMOTIONS,
}

BY_TABLE = {spec.table: spec for spec in SILVER_ORDER}

INGEST_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_platform", T.StringType()),
    T.StructField("rows_loaded", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("duration_sec", T.DecimalType(10, 2)),
    T.StructField("started_at", T.TimestampNTZType()),
])

TARGET_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("version_label", T.StringType()),
    T.StructField("employee_code", T.StringType()),
    T.StructField("month_col", T.StringType()),
    T.StructField("target_value", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
])

TARGET_REGISTRY_SCHEMA = T.StructType([
    T.StructField("version_label", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("batch_id", T.StringType()),
])
