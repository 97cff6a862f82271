"""Hand-made wire lines covering the decoding edge cases (all values invented)."""

from decimal import Decimal

from pyspark.sql import functions as F

from shopstream.operators import records as rec
from shopstream.schema import FEED_SCHEMA

# Made-up sales lines for the test; the last record has no value at all.
LINES = [
    "0,500001,10001,RED WIDGET,6,2011-01-02 03:04:00,2.5,12001.0,United Kingdom\n",
    "1,C500002,10002A,BLUE BOLT,-1,2011-01-02 03:05:00,4.0,,United Kingdom\n",
    '2,500003,10003,"TRAY, LARGE",2,2011-01-02 03:06:00,4.25,12003.0,United Kingdom\n',
    "3,500004,10004,,5,2011-01-02 03:07:00,0.0,,United Kingdom\n",
    "4,500005,10005,SMALL RING,3,2011-01-02 03:08:00,0.001,12005.0,France\n",
    "5,500006,10006\n",
    "6,500007,10007,CUP,1\n",
    "7,500008,10008,CUP,x,2011-01-02 03:09:00,1.0,12008.0,United Kingdom\n",
    "8,500009,10009,CUP,1,2011-01-02 03:10:00,1.0,12009.0,\n",
    None,
]


def _records(spark, lines=LINES):
    import datetime as dt

    ts = dt.datetime(2026, 3, 2, 9, 0)
    rows = [(None, None if v is None else bytearray(v.encode()), "t", 0, i, ts, 0) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_strict_decoding_states(spark):
    decoded = {r.src_offset: r for r in rec.decode_records(_records(spark)).collect()}
    states = [decoded[i].state for i in range(len(LINES))]
    assert states == ["home", "home", "home", "filtered", "other", "malformed", "malformed", "malformed", "unroutable", "malformed"]
    assert decoded[0].CustomerID == "12001"
    assert (decoded[1].InvoiceNo, decoded[1].StockCode, decoded[1].CustomerID) == ("C500002", "10002A", None)
    assert decoded[2].Description == "TRAY, LARGE"
    assert decoded[4].UnitPrice == Decimal("0.00")
    assert [decoded[i].cause for i in (5, 6, 7, 9)] == ["field_count", "field_count", "quantity", "null_value"]


def test_positional_decoding_keeps_the_old_quirks(spark):
    decoded = {r.src_offset: r for r in rec.decode_records_positional(_records(spark)).collect()}
    assert sorted(decoded) == [0, 1, 2, 3, 4, 6, 7, 8]
    assert decoded[0].CustomerID == 12001 and decoded[0].Country == "United Kingdom"
    assert (decoded[1].InvoiceNo, decoded[1].StockCode, decoded[1].CustomerID) == (None, None, None)
    two = decoded[2]
    assert (two.Description, two.Quantity, two.InvoiceDate, two.UnitPrice, two.CustomerID, two.Country) == (
        '"TRAY', None, None, None, 4, "12003.0")
    assert decoded[3].Description == ""
    assert abs(decoded[4].UnitPrice - 0.001) < 1e-9
    assert decoded[6].Country is None
    assert decoded[7].Quantity is None
    assert decoded[8].Country == ""


def test_every_record_lands_in_exactly_one_state(spark, data_root):
    from shopstream.plans import feed_reports as fr

    tables = f"{data_root}/odd"
    acc = fr.route_accounting(spark, tables).agg(*[F.sum(c).alias(c) for c in ["records", "malformed", "filtered", "unroutable", "home", "other"]]).first()
    assert acc.records == acc.malformed + acc.filtered + acc.unroutable + acc.home + acc.other
    distinct = fr.read_feed(spark, tables).select("partition", "offset").distinct().count()
    assert acc.records == distinct
    home = fr.route_home(spark, tables).select(*rec.KEY)
    other = fr.route_other(spark, tables).select(*rec.KEY)
    rejected = fr.reject_feed(spark, tables).select(*rec.KEY)
    assert home.join(other, rec.KEY).count() == 0
    assert home.unionByName(other).unionByName(rejected).count() == acc.home + acc.other + acc.malformed + acc.unroutable


def test_partitioning_changes_no_label(spark, data_root):
    from shopstream.plans import segment_reports as sr
    from tests.compare import spark_rows

    tables = f"{data_root}/sf0.001"
    before = spark_rows(sr.segment_sales(spark, tables), places=9)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = spark_rows(sr.segment_sales(spark, tables), places=9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_any_white_space_makes_a_spelling_variant(spark, tmp_path):
    import duckdb

    from shopstream.plans import feed_reports as fr

    variants = ["United\u00a0Kingdom", "united\x0b\u2003kingdom", "\u3000UNITED KINGDOM\x85"]
    countries = [*variants, "United Kingdom", "UnitedKingdom", "UK", "France"]
    lines = [f"{i},500001,10001,CUP,6,2011-01-02 03:04:00,2.5,12001,{c}\n" for i, c in enumerate(countries)]
    path = str(tmp_path / "feed_messages.parquet")
    _records(spark, lines).write.parquet(path)
    found = {tuple(r) for r in fr.country_spelling_variants(spark, str(tmp_path)).collect()}
    assert found == {(c, 1) for c in variants}
    with duckdb.connect() as con:
        con.sql(f"CREATE VIEW feed_messages AS SELECT * FROM '{path}/*.parquet'")
        assert set(con.sql(fr.COUNTRY_SPELLING_VARIANTS_SQL).fetchall()) == found
