"""Hand-made cases where redelivery, nulls and odd line ends once gave wrong results."""

from pyspark.sql import functions as F

from trawl.functions.text import parent_folder_name, single_space_tokens
from trawl.operators.sketches import heavy_hitters
from trawl.plans.weblog import hits_per_status, log_rollup
from trawl.tables import table


def test_redelivered_line_hides_no_heavy_hitter(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 20, "busy").otherwise(F.concat(F.lit("ip"), "id")).alias("ip"))
    repeated = rows.where("id = 999").crossJoin(spark.range(9000).select(F.lit(1).alias("x"))).select("id", "ip")
    assert [r.ip for r in heavy_hitters(rows.union(repeated), "ip", "id").collect()] == ["busy"]


def test_single_space_tokens_keep_a_final_carriage_return(spark):
    df = spark.createDataFrame([("a \r",), (" \r",), ("a  ",), ("",)], "line string")
    assert [r[0] for r in df.select(single_space_tokens("line")).collect()] == [["a", "\r"], ["", "\r"], ["a"], [""]]


def test_path_without_folder_has_no_parent(spark):
    df = spark.createDataFrame([("a.txt",), ("/x/b/a.txt",)], "path string")
    assert [r[0] for r in df.select(parent_folder_name("path")).collect()] == [None, "b"]


def test_log_summaries_do_not_shuffle_whole_lines(spark, sf001):
    for job in (log_rollup, hits_per_status):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        first_aggregate = [x for x in plan.splitlines() if "Aggregate" in x][-1]
        assert "line_id" in first_aggregate and " line#" not in first_aggregate
