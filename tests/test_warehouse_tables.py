"""Every silver, gold and mart table against its reference SQL."""

import os

import pytest

from tallyspark import jobs
from tallyspark.plans import expected_sql as X
from tests.compare import assert_same, duck
from tests.conftest import data_root

TABLES = [
    ("stg_sales_transactions", X.STG_SALES_TRANSACTIONS_SQL),
    ("stg_customers", X.STG_CUSTOMERS_SQL),
    ("stg_products", X.STG_PRODUCTS_SQL),
    ("stg_employees", X.STG_EMPLOYEES_SQL),
    ("stg_distributor_master", X.STG_DISTRIBUTOR_MASTER_SQL),
    ("stg_distributor_orders", X.STG_DISTRIBUTOR_ORDERS_SQL),
    ("stg_sales_targets_versioned", X.STG_SALES_TARGETS_VERSIONED_SQL),
    ("stg_territory_mapping", X.STG_TERRITORY_MAPPING_SQL),
    ("stg_promotion_program", X.STG_PROMOTION_PROGRAM_SQL),
    ("stg_return_transactions", X.STG_RETURN_TRANSACTIONS_SQL),
    ("dim_date", X.DIM_DATE_SQL),
    ("dim_employees", X.DIM_EMPLOYEES_SQL),
    ("dim_customers", X.DIM_CUSTOMERS_SQL),
    ("dim_products", X.DIM_PRODUCTS_SQL),
    ("dim_distributors", X.DIM_DISTRIBUTORS_SQL),
    ("fact_targets", X.FACT_TARGETS_SQL),
    ("fact_returns", X.FACT_RETURNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", TABLES, ids=[t[0] for t in TABLES])
def test_table_matches_reference(spark, name, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql, name)
