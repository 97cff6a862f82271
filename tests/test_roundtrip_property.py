"""Property: any typed sales row, encoded as a wire line, decodes to itself."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstream.functions.encode import encode_fields
from shopstream.operators import records as rec
from shopstream.schema import SALES_FIELDS

# Generated, made-up field values: text with commas, quotes, CR/LF, spaces and
# non-ASCII letters, never empty (an empty field decodes to NULL).
text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\r\nÉé1.')), min_size=1, max_size=12))
ids = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789ACX ")), min_size=1, max_size=8).filter(lambda s: not s.endswith(".0")))
quantity = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
date = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1000, 1, 1), max_value=dt.datetime(9999, 12, 31)).map(lambda d: d.replace(microsecond=0)))
price = st.one_of(st.none(), st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2))
row = st.tuples(ids, ids, text, quantity, date, price, ids, text)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(row, min_size=1, max_size=60))
def test_encode_then_decode_is_identity(spark, rows):
    schema = "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp_ntz, UnitPrice decimal(10,2), CustomerID string, Country string"
    df = spark.createDataFrame(rows, schema).withColumn("_i", F.monotonically_increasing_id())
    lines = df.select("_i", F.concat_ws(",", F.lit("0"), *encode_fields()).alias("line"))
    again = rec.decode_text_column(lines, F.col("line"), F.lit(True), ["_i"])
    assert again.where(F.col("cause").isNotNull()).count() == 0
    want = df.select("_i", *SALES_FIELDS)
    got = again.select("_i", *SALES_FIELDS)
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
