import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakekit.plans import governed, governed_sql, jobs
from lakekit.sources.tables import read_table
from oracle import assert_same, data_root, duck

CASES = [
    (jobs.governed_feeds_load, governed_sql.GOVERNED_FEEDS_LOAD_SQL),
    (governed.customer_ingest, governed_sql.CUSTOMER_INGEST_SQL),
    (governed.product_ingest, governed_sql.PRODUCT_INGEST_SQL),
    (governed.employee_ingest, governed_sql.EMPLOYEE_INGEST_SQL),
    (governed.store_ingest, governed_sql.STORE_INGEST_SQL),
    (governed.order_ingest, governed_sql.ORDER_INGEST_SQL),
    (governed.payment_ingest, governed_sql.PAYMENT_INGEST_SQL),
    (governed.ingestion_audit, governed_sql.INGESTION_AUDIT_SQL),
    (governed.payment_order_mismatch, governed_sql.PAYMENT_ORDER_MISMATCH_SQL),
    (governed.primary_key_check, governed_sql.PRIMARY_KEY_CHECK_SQL),
    (governed.customer_silver, governed_sql.CUSTOMER_SILVER_SQL),
    (governed.transaction_silver, governed_sql.TRANSACTION_SILVER_SQL),
    (governed.customer_360, governed_sql.CUSTOMER_360_SQL),
    (governed.transaction_gold, governed_sql.TRANSACTION_GOLD_SQL),
    (governed.customer_secure_view, governed_sql.CUSTOMER_SECURE_VIEW_SQL),
    (governed.employee_secure_view, governed_sql.EMPLOYEE_SECURE_VIEW_SQL),
    (governed.payment_secure_view, governed_sql.PAYMENT_SECURE_VIEW_SQL),
    (governed.order_region_view, governed_sql.ORDER_REGION_VIEW_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), duck(root), sql)


def test_western_orders_are_visible_to_the_western_group(spark, sf001, tmp_path):
    """Half of the stores and orders are moved to the west for this test."""
    for name in ("shoppers", "staff", "products"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path)
    for name, key in (("stores", "store_id"), ("shop_orders", "order_id")):
        table = read_table(spark, sf001, name)
        region = F.when(F.crc32(F.col(key).cast("binary")) % 2 == 0, "WEST").otherwise("EAST")
        pq.write_table(table.withColumn("region", region).toArrow(), tmp_path / f"{name}.parquet")
    view = governed.order_region_view(spark, str(tmp_path))
    rows = view.collect()
    assert rows and {r.region for r in rows} == {"WEST"}
    accepted = governed._orders(spark, str(tmp_path)).accepted
    assert len(rows) == accepted.where("region = 'WEST'").count() < accepted.count()
    assert_same(view, duck(str(tmp_path)), governed_sql.ORDER_REGION_VIEW_SQL)
