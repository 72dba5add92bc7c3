"""Parsers, encoders and quality jobs against reference SQL run by DuckDB."""

import pytest

from spokewise.plans import ingest, quality
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "load_order_lines": (ingest.load_order_lines_job, ingest.LOAD_ORDER_LINES_SQL),
    "order_payload_rejects": (ingest.order_payload_rejects_job, ingest.ORDER_PAYLOAD_REJECTS_SQL),
    "load_products": (ingest.load_products_job, ingest.LOAD_PRODUCTS_SQL),
    "product_payload_rejects": (ingest.product_payload_rejects_job, ingest.PRODUCT_PAYLOAD_REJECTS_SQL),
    "load_shops": (ingest.load_shops_job, ingest.LOAD_SHOPS_SQL),
    "shop_payload_rejects": (ingest.shop_payload_rejects_job, ingest.SHOP_PAYLOAD_REJECTS_SQL),
    "encode_order_payloads": (ingest.encode_order_payloads_job, ingest.ENCODE_ORDER_PAYLOADS_SQL),
    "encode_catalog_payloads": (ingest.encode_catalog_payloads_job, ingest.ENCODE_CATALOG_PAYLOADS_SQL),
    "republished_order_payloads": (ingest.republished_order_payloads_job, ingest.REPUBLISHED_ORDER_PAYLOADS_SQL),
    "payload_reject_summary": (ingest.payload_reject_summary_job, ingest.PAYLOAD_REJECT_SUMMARY_SQL),
    "duplicate_order_lines": (quality.duplicate_order_lines_job, quality.DUPLICATE_ORDER_LINES_SQL),
    "duplicate_catalog_ids": (quality.duplicate_catalog_ids_job, quality.DUPLICATE_CATALOG_IDS_SQL),
    "unmatched_product_ids": (quality.unmatched_product_ids_job, quality.UNMATCHED_PRODUCT_IDS_SQL),
    "unmatched_shop_keys": (quality.unmatched_shop_keys_job, quality.UNMATCHED_SHOP_KEYS_SQL),
    "category_spellings": (quality.category_spellings_job, quality.CATEGORY_SPELLINGS_SQL),
    "late_order_arrivals": (quality.late_order_arrivals_job, quality.LATE_ORDER_ARRIVALS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same(job(spark, path), sql, path)
