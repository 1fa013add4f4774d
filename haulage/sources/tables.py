"""Declared schemas of the source tables and a lazy table loader.

Reading with a declared schema (instead of trusting whatever the files say)
fixes column types across extracts and lets Parquet skip schema merging.
Only the columns a job selects are read: Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark DDL of every input table, one line per table.
SCHEMAS: dict[str, str] = {
    "ref_code": (
        "domain STRING, id BIGINT, name STRING, alt_name STRING, parent_id BIGINT, "
        "other_id BIGINT, num INT, active BOOLEAN, partner_id BIGINT"
    ),
    "partner": (
        "id BIGINT, parent_id BIGINT, name STRING, active BOOLEAN, is_company BOOLEAN, "
        "company_type STRING, type STRING, reg_code STRING, vat STRING, target_segment STRING, "
        "block_id BIGINT, blacklist_id BIGINT, our_company_id BIGINT, sales_department_id BIGINT, "
        "account_manager_id BIGINT, customer_status_id BIGINT, partner_group_id BIGINT, "
        "signed_contract_id BIGINT, bill_payer_id BIGINT, country_id BIGINT, "
        "phone_country_id BIGINT, mobile_country_id BIGINT, mobile2_country_id BIGINT, "
        "phone STRING, mobile STRING, mobile2 STRING, email STRING, email2 STRING, "
        "job_position STRING, decision_maker BOOLEAN, lang STRING, newsletter_ok BOOLEAN, "
        "participate_ok BOOLEAN, create_date TIMESTAMP_NTZ, first_order_date DATE, "
        "total_vehicle_owned INT, boarders_vehicles_qty INT"
    ),
    "transport_line": "id BIGINT, plate_number STRING, partner_id BIGINT, payer_id BIGINT",
    "external_registry": "db_plate_number STRING, db STRING, listed_on DATE",
    "sales_order": (
        "id BIGINT, name STRING, customer_id BIGINT, customer_name STRING, carrier_id BIGINT, "
        "truck_plate_number_id BIGINT, trailer_plate_number STRING, stage_id BIGINT, "
        "border_crossing_id BIGINT, main_cancel_reason_id BIGINT, "
        "detailed_cancel_reason_name STRING, email STRING, cmr_qty INT, "
        "create_date TIMESTAMP_NTZ, date_of_request TIMESTAMP_NTZ, "
        "order_done_time TIMESTAMP_NTZ, write_date TIMESTAMP_NTZ"
    ),
    "invoice_line": (
        "id BIGINT, order_id BIGINT, product_tmp_id BIGINT, product_direction_id BIGINT, "
        "total_price DECIMAL(18,2)"
    ),
    "work_order": (
        "id BIGINT, order_funnel_id BIGINT, name STRING, lrn_number STRING, mrn_number STRING, "
        "service_code STRING, cargo_value DECIMAL(18,2), warranty_eur DECIMAL(18,2), "
        "codes_qty INT, excisable_goods BOOLEAN, service_price DECIMAL(18,2), "
        "main_cancel_reason_id BIGINT, detailed_cancel_reason_name STRING"
    ),
    "order_attachment": "order_id BIGINT, attachment_id BIGINT, file_name STRING",
    "attachment_file": "attachment_id BIGINT, content BINARY",
    "sighting": (
        "plate STRING, source_url STRING, queue_admission STRING, scraped_at TIMESTAMP_NTZ, "
        "queue_no INT, vehicle_type STRING"
    ),
    "vehicle_load": (
        "id BIGINT, nr_external STRING, commodity_id BIGINT, vehicle_id BIGINT, "
        "flag_active BOOLEAN, flag_archive BOOLEAN, flag_logistics_visible BOOLEAN, "
        "flag_planning_visible BOOLEAN, date_from TIMESTAMP_NTZ, date_to TIMESTAMP_NTZ, "
        "date_loading_plan TIMESTAMP_NTZ"
    ),
    "lot": "id BIGINT, load_id BIGINT, date_departure TIMESTAMP_NTZ, order_index STRING",
    "lot_vehicle": "lot_id BIGINT, vin STRING, model STRING",
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (one Parquet file or folder per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy, attribute-style access to the tables under one folder.

    ``Tables(spark, base).sales_order`` reads ``<base>/sales_order.parquet``
    on first use. Nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
