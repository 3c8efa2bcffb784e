"""Streams that keep totals or a ledger over restarts; all log lines are made up for these tests."""

from pyspark.sql import functions as F

from trawl.plans import streams as S
from trawl.streaming.totals import keep_totals, latest_totals
from trawl.tables import SCHEMAS


def test_province_hours_with_late_and_redelivered_lines(spark, tmp_path):
    line = lambda ip, time: f'{ip} - - [{time}] "GET / HTTP/1.1" 200 5 "-" "agent"'
    ranges = spark.createDataFrame([(16777216, 16777471, "CN", "c", "West", "x", "h"), (16777472, 16777727, "CN", "c", " ", "x", "h")], SCHEMAS["ip_ranges"])
    arrivals = [
        [(1, line("1.0.0.1", "12/May/2025:10:05:00 +0000")), (2, line("1.0.0.2", "12/May/2025:12:59:59 +0200")), (3, line("1.0.1.1", "12/May/2025:10:05:00 +0000"))],
        [(1, line("1.0.0.1", "12/May/2025:10:05:00 +0000")), (4, line("1.0.0.1", "12/May/2025:11:00:00 +0000")), (5, "junk")],
        [(2, line("1.0.0.2", "12/May/2025:12:59:59 +0200")), (6, line("1.0.0.9", "10/May/2025:11:00:00 +0000")), (7, line("1.0.0.9", "40/May/2025:11:00:00 +0000"))],
    ]
    seen = []
    for rows in arrivals:  # each run goes on from the checkpoint of the one before
        spark.createDataFrame(rows, "line_id long, line string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        lines = spark.readStream.schema("line_id long, line string").parquet(f"{tmp_path}/log")
        query = S.start_province_hours(lines, ranges, f"{tmp_path}/totals", f"{tmp_path}/checkpoint")
        query.processAllAvailable()
        query.stop()
        seen.append({(r.hour.strftime("%d %H"), r.province): r.pv for r in S.province_hours(spark, f"{tmp_path}/totals").collect()})
    assert seen == [{("12 10", "West"): 2}, {("12 10", "West"): 2, ("12 11", "West"): 1}, {("12 10", "West"): 2, ("12 11", "West"): 1, ("10 11", "West"): 1}]


def test_counted_ids_lie_on_disk_and_a_stream_with_an_interval_stops_between_batches(spark, tmp_path):
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    log = spark.range(40).selectExpr("id % 30 as id", "'a' as kind")
    log.repartition(4).write.parquet(f"{tmp_path}/log")
    records = spark.readStream.schema("id long, kind string").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/log")
    start = lambda **options: keep_totals(records, "id", ["kind"], "n", f"{tmp_path}/totals", f"{tmp_path}/checkpoint", **options)
    query = start(trigger="1000 days")
    while query.isActive and query.lastProgress is None:
        query.awaitTermination(1)
    query.stop()
    assert query.exception() is None and query.lastProgress.batchId == 0
    assert any(name.startswith("rocksdb") for name in query.lastProgress.stateOperators[0].customMetrics)
    assert not (tmp_path / "checkpoint" / "offsets" / "1").exists()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider
    query = start()
    query.processAllAvailable()
    query.stop()
    assert [tuple(r) for r in latest_totals(spark, f"{tmp_path}/totals", "kind string, n bigint").collect()] == [("a", 30)]


def test_ledger_of_offsets_over_a_restart(spark, sf001):
    ledger = S.kafka_stream_restart_events(spark, sf001).toPandas().sort_values("batch_id")
    messages = S.table(spark, sf001, "kafka_records").select("topic", "partition", "offset").distinct()
    assert ledger.batch_id.nunique() > 1 and ledger.n.sum() == messages.count()
    assert (ledger.n == ledger.last_offset - ledger.first_offset + 1).all()  # offsets of the table have no gaps
    for _, part in ledger.groupby(["topic", "partition"]):
        assert (part.first_offset.to_numpy()[1:] == part.last_offset.to_numpy()[:-1] + 1).all()


def test_relocated_hits_are_those_of_the_new_release(spark, sf001, tmp_path):
    from trawl.operators.relocation import relocate, stored_hits
    from trawl.operators.weblog import LOCATION_FIELDS, distinct_lines, ip_field, locate_ips
    from trawl.plans import weblog

    store, new = str(tmp_path / "hits"), S.table(spark, sf001, "ip_ranges_next")
    moved = weblog.relocate_hits(spark, sf001, store)
    assert moved.count() > 0 and relocate(spark, store, new).count() == 0
    want = locate_ips(distinct_lines(S.table(spark, sf001, "access_log"), ip=ip_field("line", trim=True)), new)
    have = stored_hits(spark, store).select("line_id", "ip", *[F.col(c) for c in LOCATION_FIELDS])
    assert have.exceptAll(want).count() == 0 and have.count() == want.count()
