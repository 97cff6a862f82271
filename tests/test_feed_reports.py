"""Feed jobs against independent DuckDB SQL, on every scale and the odd tables."""

import pytest

from shopstream.plans import feed_reports as fr
from tests.compare import assert_same, duck

CASES = [
    (fr.decode_feed, fr.DECODE_FEED_SQL),
    (fr.reject_feed, fr.REJECT_FEED_SQL),
    (fr.dedup_landed_messages, fr.DEDUP_LANDED_MESSAGES_SQL),
    (fr.clean_sales, fr.CLEAN_SALES_SQL),
    (fr.route_home, fr.ROUTE_HOME_SQL),
    (fr.route_other, fr.ROUTE_OTHER_SQL),
    (fr.feed_batches, fr.FEED_BATCHES_SQL),
    (fr.route_accounting, fr.ROUTE_ACCOUNTING_SQL),
    (fr.invalid_field_profile, fr.INVALID_FIELD_PROFILE_SQL),
    (fr.partition_progress, fr.PARTITION_PROGRESS_SQL),
    (fr.redelivered_records, fr.REDELIVERED_RECORDS_SQL),
    (fr.sales_by_country, fr.SALES_BY_COUNTRY_SQL),
    (fr.invoice_totals, fr.INVOICE_TOTALS_SQL),
    (fr.cancellation_rate_by_country, fr.CANCELLATION_RATE_BY_COUNTRY_SQL),
    (fr.customer_rfm, fr.CUSTOMER_RFM_SQL),
    (fr.top_products_home, fr.TOP_PRODUCTS_HOME_SQL),
    (fr.daily_revenue_by_route, fr.DAILY_REVENUE_BY_ROUTE_SQL),
    (fr.heavy_customers, fr.HEAVY_CUSTOMERS_SQL),
    (fr.stock_price_range, fr.STOCK_PRICE_RANGE_SQL),
    (fr.description_variants, fr.DESCRIPTION_VARIANTS_SQL),
    (fr.country_spelling_variants, fr.COUNTRY_SPELLING_VARIANTS_SQL),
    (fr.customer_country_conflicts, fr.CUSTOMER_COUNTRY_CONFLICTS_SQL),
    (fr.late_lines, fr.LATE_LINES_SQL),
    (fr.serving_contract_violations, fr.SERVING_CONTRACT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_encoded_lines_decode_to_the_same_fields(spark, data_root):
    """Round trip: encode every decoded row, decode the lines again."""
    from pyspark.sql import functions as F

    from shopstream.operators import records as rec
    from shopstream.plans import export_jobs as ej
    from shopstream.schema import SALES_FIELDS

    tables = f"{data_root}/odd"
    lines = ej.encode_sales_lines(spark, tables)
    again = rec.decode_text_column(lines, F.col("line"), F.lit(True), ["src_partition", "src_offset"])
    assert again.where(F.col("cause").isNotNull()).count() == 0
    original = fr.decode_feed(spark, tables)
    diff = original.select(*rec.KEY, *SALES_FIELDS).exceptAll(again.select(*rec.KEY, *SALES_FIELDS))
    assert diff.count() == 0
    index = [r[0] for r in lines.select(F.split("line", ",")[0].cast("long")).collect()]
    assert sorted(index) == list(range(len(index)))


def test_indexed_export_has_header_and_dense_numbers(spark, data_root):
    from shopstream.plans import export_jobs as ej
    from shopstream.schema import EXPORT_HEADER

    tables = f"{data_root}/sf0.001"
    rows = ej.csv_export_indexed(spark, tables).orderBy("line_number").collect()
    assert rows[0].line == EXPORT_HEADER
    assert [r.line_number for r in rows] == list(range(len(rows)))
    assert len(rows) == fr.decode_feed(spark, tables).count() + 1
    assert all(r.line.startswith(f"{r.line_number - 1},") for r in rows[1:])
