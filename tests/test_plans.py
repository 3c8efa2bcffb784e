"""Physical-plan properties that matter at scale."""

from trawl.plans import graph, text, visits, weblog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = _plan(weblog.top_ips(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_shuffle(spark, sf001):
    plan = _plan(weblog.top_ips_per_file(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_range_lookup_is_a_hash_join(spark, sf001):
    plan = _plan(weblog.hits_per_province(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(weblog.hits_per_ip(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    plan = _plan(text.filter_lines(spark, sf001))
    assert "PushedFilters: [IsNotNull(line), StringContains(line,hello)]" in plan


def test_no_python_in_relational_jobs(spark, sf001):
    for df in [weblog.log_rollup(spark, sf001), text.word_count_by_folder(spark, sf001),
               graph.extend_paths(spark, sf001), weblog.traffic_summary(spark, sf001)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_dedup_and_counts_use_hash_aggregation(spark, sf001):
    plan = _plan(weblog.hits_per_ip(spark, sf001))
    assert "SortAggregate" not in plan
    assert "partial_count" in plan


def test_preview_limits_lines_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(text.preview_documents(spark, sf001))


def test_ingest_rerun_reads_stored_ids_without_a_shuffle(spark, sf001):
    import tempfile

    from trawl.operators.ingest import ingest_lines, ingested_table
    from trawl.tables import table

    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ingested"
    raw = table(spark, sf001, "access_log")
    ingest_lines(spark, raw, target)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = spark.table(ingested_table(spark, target)).select("line_id")
        fresh = raw.select("line_id", "log_file", "received", "line").distinct()
        plan = _plan(fresh.join(stored, "line_id", "left_anti"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Two exchanges, both for the new lines (dedup, then alignment to the buckets); none for stored ids.
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 2


def test_closure_known_pairs_are_not_reshuffled(spark, sf001):
    from trawl.operators.graph import transitive_closure
    from trawl.tables import table

    transitive_closure(table(spark, sf001, "tree_edges"), table_name="closure_pairs")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known = spark.table("closure_pairs")
        candidates = known.select("src", "dst").distinct()
        plan = _plan(candidates.join(known, ["src", "dst"], "left_anti"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "Bucketed: true" in plan
    assert "Exchange" not in plan


def test_filters_on_parsed_lines_do_not_parse_again(spark, sf001):
    from trawl.operators.visits import dated_requests
    from trawl.tables import table

    dated = dated_requests(table(spark, sf001, "access_log"))
    assert dated._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 1


def test_sessions_shuffle_requests_once_and_their_sums_once(spark, sf001):
    plan = _plan(visits.visitor_sessions(spark, sf001))
    assert plan.count("Exchange") == 2
