"""Declared schemas of the input tables and a scan that binds them by name.

Scans never infer a schema: each table is read with its declared ``StructType`` so
that a changed or dirty file fails loudly instead of silently re-typing columns,
and so that Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import ensure_checkpoint_dir, table_path

SCHEMAS: dict[str, str] = {
    # points ledger: signed cents, type 1 earn / 2 spend
    "point_trace": (
        "trace_id bigint, login_id string, create_date timestamp_ntz, change bigint, type int, "
        "specific_type int, long_describe string, short_describe string"
    ),
    # point orders: point in cents, flow_number is the payer login, content is JSON
    "order_v1": (
        "id bigint, created_date timestamp_ntz, point bigint, type int, specific_type int, "
        "flow_number string, phone_number string, content string"
    ),
    "user_discount": (
        "id bigint, login_id string, scope string, discount_name string, "
        "deductible_amount decimal(18,2), issued_at timestamp_ntz"
    ),
    "user_discount_detail": (
        "user_discount_id bigint, login_id string, create_time timestamp_ntz, type int, "
        "discriminator string, order_amount decimal(18,2), reduce_amount decimal(18,2)"
    ),
    "elimination_trace": (
        "payout_id bigint, date date, merchant_name string, amount decimal(18,2), status string, "
        "created_date timestamp_ntz, modify_date timestamp_ntz"
    ),
    "trade_order": (
        "order_no string, login_id string, status string, specific_type int, sku_no string, "
        "create_date timestamp_ntz, delivery_name string, delivery_phone string, "
        "delivery_address string, rating int, review_text string"
    ),
    "signin": "login_id string, create_date timestamp_ntz",
    "user_profile": (
        "login_id string, device_type string, device_id string, device_address string, email string, "
        "image string, nick_name string, social_id string, sex string, phone_no string, "
        "school_name string, major string, signature string, social_image string, social_nick string, "
        "openid string, updated_at timestamp_ntz"
    ),
    "profile_extra": "login_id string, game_image string, entrance_year string, updated_at timestamp_ntz",
    "event_archive": "archive_day date, file_name string, line_no int, line string",
    "captured_payloads": (
        "capture_id bigint, service string, host string, kind string, captured_at timestamp_ntz, body string"
    ),
    "scan_ledger": "login_id string, facility_code string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Columns of the account profile in table order (without the key and update time).
PROFILE_FIELDS = [
    "device_type", "device_id", "device_address", "email", "image", "nick_name", "social_id", "sex",
    "phone_no", "school_name", "major", "signature", "social_image", "social_nick", "openid",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan input table ``name`` under ``root`` with its declared schema.

    Also makes sure the session has a checkpoint folder, which jobs use to cut
    lineage of reused intermediate results.
    """
    ensure_checkpoint_dir(spark)
    # Objects that repeat a key are well formed; their last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def table_glob(root: str, name: str) -> str:
    """Glob that matches the table's file and any later files named like it (stream sources)."""
    return f"{root.rstrip('/')}/{name}*.parquet"
