"""Raw landing tables: declared schemas and a reader.

A lakehouse root folder holds one Parquet file or folder per table, named
``<table>.parquet``.  Readers always pass the declared schema so a drifting
file is caught at read time rather than deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared layouts of the raw feeds, as DDL strings.
SCHEMAS: dict[str, str] = {
    "store_sales": (
        "sale_id bigint, store_id string, customer_id string, product_id string, sale_date date, "
        "quantity int, price double, source_file string, ingested_at timestamp, rescued_data string"
    ),
    "shoppers": (
        "customer_id string, first_name string, last_name string, email string, phone string, "
        "date_of_birth date, customer_type string, status string, loyalty_tier string, "
        "address_line1 string, city string, state string, postal_code string, country string, "
        "registration_date date, created_at timestamp"
    ),
    "products": (
        "product_id string, product_name string, category string, subcategory string, brand string, "
        "supplier_id string, unit_cost decimal(18,2), selling_price decimal(18,2), "
        "tax_rate decimal(5,2), product_status string, launch_date date"
    ),
    "stores": (
        "store_id string, store_name string, store_type string, city string, state string, "
        "postal_code string, region string, manager_id string, opening_date date, store_status string"
    ),
    "staff": (
        "employee_id string, first_name string, last_name string, email string, phone string, "
        "date_of_birth date, department string, job_title string, manager_id string, "
        "employment_status string, employment_type string, annual_salary decimal(18,2), joining_date date"
    ),
    "shop_orders": (
        "order_id string, customer_id string, store_id string, product_id string, order_date date, "
        "quantity int, unit_price decimal(18,2), discount_amount decimal(18,2), "
        "tax_amount decimal(18,2), total_amount decimal(18,2), payment_method string, "
        "order_status string, region string"
    ),
    "payments": (
        "payment_id string, order_id string, customer_id string, payment_method string, "
        "payment_status string, transaction_amount decimal(18,2), currency string, "
        "transaction_timestamp timestamp, card_last4 string, payment_provider string, country string"
    ),
    "hosts": (
        "host_id bigint, host_name string, host_since date, is_superhost boolean, "
        "response_rate bigint, created_at timestamp"
    ),
    "listings": (
        "listing_id bigint, host_id bigint, property_type string, room_type string, city string, "
        "country string, accommodates bigint, bedrooms bigint, bathrooms double, "
        "price_per_night decimal(18,2), created_at timestamp"
    ),
    "bookings": (
        "booking_id string, listing_id bigint, booking_date timestamp, nights_booked bigint, "
        "booking_amount decimal(18,2), cleaning_fee decimal(18,2), service_fee decimal(18,2), "
        "booking_status string, created_at timestamp"
    ),
    "pipeline_runs": (
        "run_id string, pipeline_name string, status string, start_time timestamp, "
        "end_time timestamp, records_read bigint, records_written bigint, records_failed bigint, "
        "duplicate_records bigint, validation_failures bigint, validation_percentage double, "
        "sla_minutes double, retry_count int, recovery_minutes double, "
        "acknowledgement_minutes double, tasks array<struct<task_name: string, "
        "sla_minutes: double, duration_minutes: double, status: string>>"
    ),
    "column_tag_registry": (
        "tag_id bigint, table_name string, column_name string, classification string, "
        "classification_status string, data_steward string, updated_at timestamp"
    ),
    "lineage_records": (
        "record_id bigint, source_table string, source_column string, target_table string, target_column string, "
        "relationship_type string, pipeline_name string, transformation_type string, data_classification string, "
        "is_active boolean, declared_at timestamp"
    ),
    "governance_registry": (
        "entry_id bigint, record_type string, catalog_name string, schema_name string, table_name string, "
        "business_domain string, business_owner string, criticality string, data_classification string, "
        "contains_pii boolean, contains_financial_data boolean, contains_pci_data boolean, row_filter_column string, "
        "policy_name string, policy_status string, user_name string, group_name string, principal_type string, "
        "principal_name string, object_name string, privilege string, access_level string, access_status string, "
        "access_type string, access_value string, is_active boolean, region string, effective_from date, effective_to date"
    ),
    "access_log": (
        "access_id bigint, user_name string, catalog_name string, schema_name string, table_name string, action string, "
        "access_time timestamp"
    ),
    "ops_events": (
        "event_id bigint, entity_type string, entity_id string, pipeline_name string, "
        "severity string, title string, message string, status string, actor string, "
        "event_time timestamp, received_at timestamp, note string, root_cause string"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a lakehouse root folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(root, name))
