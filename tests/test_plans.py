"""Physical plans: decoding and labelling stay on the JVM, scans read only
the columns they need, and the model table is broadcast."""

from shopstream.plans import feed_reports as fr
from shopstream.plans import segment_reports as sr


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_is_jvm_side_and_pruned(spark, data_root):
    plan = _plan(fr.sales_by_country(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan
    assert "SortAggregate" not in plan
    # The scan reads the four columns the decoder uses, not the whole record.
    assert "struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_labelling_broadcasts_the_models(spark, data_root):
    df = sr.segment_feed(spark, f"{data_root}/sf0.001").labelled
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_window_table_is_broadcast(spark, data_root):
    df = fr.route_accounting(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
