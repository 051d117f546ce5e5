"""Full warehouse refresh: every silver and gold table in dependency order.

Tables are built level by level in dependency order; the tables of one level
do not read each other, so their writes run as concurrent Spark jobs.  Each
table is read back before the next level is built, so later models read the
stored copy (lineage is cut at every layer and the facts always join the
freshly numbered dimensions).  A rerun after a stop simply overwrites
everything again; there is nothing to clean up.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyspark.plans import quality
from tallyspark.plans.models import BUILD_ORDER, Models
from tallyspark.plans.warehouse import Warehouse

REFRESH_SCHEMA = T.StructType([
    T.StructField("build_order", T.IntegerType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


# Dependency levels: a table reads only tables of earlier levels.
LEVELS = (
    ("stg_sales_transactions", "stg_customers", "stg_products", "stg_employees",
     "stg_distributor_master", "stg_distributor_orders", "stg_sales_targets_versioned",
     "stg_territory_mapping", "stg_promotion_program", "stg_return_transactions", "dim_date"),
    ("dim_employees", "dim_customers", "dim_products", "dim_distributors", "fact_targets",
     "fact_returns"),
    ("fact_sales", "mart_distributor_performance"),
    ("mart_sales_vs_target",),
)


def refresh_warehouse(models: Models, warehouse: Warehouse,
                      run_checks: bool = True, max_parallel: int = 4) -> DataFrame:
    """Build and store the 20 tables; one row per table with its row count.

    The data-quality report runs on the stored tables afterwards and is
    stored as ``dwh/data_quality_report``, with the calendar and layer
    checkpoints as ``dwh/calendar_checkpoints``; failed checks are reported
    there, not raised.
    """
    warehouse.init_layers()
    layer_of = dict((name, layer) for layer, name in BUILD_ORDER)
    counts: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        for level in LEVELS:
            plans = {name: models[name] for name in level}  # built in order, lazily
            stored = dict(zip(level, pool.map(
                lambda name: warehouse.overwrite(plans[name], layer_of[name], name), level)))
            for name, df in stored.items():
                models.put(name, df)
            counts.update(zip(level, pool.map(lambda name: stored[name].count(), level)))
    built = [(order, layer, name, counts[name])
             for order, (layer, name) in enumerate(BUILD_ORDER, start=1)]
    if run_checks:
        warehouse.overwrite(quality.data_quality_report(models), "dwh",
                            "data_quality_report")
        warehouse.overwrite(quality.calendar_checkpoints(models, warehouse.layers()), "dwh",
                            "calendar_checkpoints")
    return models.spark.createDataFrame(built, REFRESH_SCHEMA)
