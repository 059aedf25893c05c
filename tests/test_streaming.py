"""Streams and the incremental merge: batch boundaries, restarts and replays change nothing."""

import os

from pyspark.sql import functions as F

from vaultline.plans.incremental import last_committed, run_incremental_merge
from vaultline.plans.loads import ledger_load
from vaultline.sources.tables import load_tables
from vaultline.operators.snapshot import latest_as_of
from vaultline.streaming.ledger_stream import (_upsert_latest, run_daily_stream, run_dedup_stream,
                                               run_latest_balance_stream)

from helpers import assert_same_rows

COLS = ["txn_id", "account_id", "currency", "txn_time", "balance", "loaded_at"]


def _land(spark, source, folder, parts):
    """Split the ledger into arrival files by loaded_at, plus a late re-delivery file."""
    ledger = spark.read.parquet(f"{source}/ledger.parquet")
    bounds = ledger.select(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")),
                                               [i / parts for i in range(1, parts)], 1000)).first()[0]
    edges = [None] + list(bounds) + [None]
    micros = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    files = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (micros > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (micros <= edges[i + 1])
        path = f"{folder}/part{i:02d}"
        ledger.where(cond).coalesce(1).write.parquet(path)
        files.append(path)
    return ledger, files


def _move_in(files, landing, names):
    os.makedirs(landing, exist_ok=True)
    for src in files:
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"ledger-{os.path.basename(src)}.parquet"))
                names.append(src)


def test_dedup_stream_with_restart_equals_batch_load(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    ledger, files = _land(spark, source, f"{scratch}/parts", 6)
    landing, target, cp, moved = f"{scratch}/landing", f"{scratch}/postings", f"{scratch}/cp", []
    _move_in(files[:3], landing, moved)
    run_dedup_stream(spark, f"{landing}/ledger*.parquet", target, cp, max_files_per_trigger=1)
    _move_in(files[3:], landing, moved)
    # the first file delivered again, long after its postings were ingested
    os.link(os.path.join(landing, "ledger-part00.parquet"), os.path.join(landing, "ledger-part99.parquet"))
    run_dedup_stream(spark, f"{landing}/ledger*.parquet", target, cp, max_files_per_trigger=2)
    got = spark.read.parquet(target).select(*COLS).collect()
    expected = ledger_load(load_tables(spark, source)).select(*COLS).collect()
    assert len(got) == len(expected)
    assert_same_rows(got, expected)


def test_daily_and_latest_streams_with_restart_and_late_postings_equal_batch(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    ledger, files = _land(spark, source, f"{scratch}/parts", 4)
    landing, balances, moved = f"{scratch}/landing", f"{scratch}/balances", []
    glob = f"{landing}/ledger*.parquet"
    # The earliest arrivals come last, after a restart.
    for some in (files[2:], files[:2]):
        _move_in(some, landing, moved)
        run_daily_stream(spark, glob, f"{scratch}/p", f"{scratch}/daily", f"{scratch}/cp1", max_files_per_trigger=1)
        run_latest_balance_stream(spark, glob, balances, f"{scratch}/cp2", max_files_per_trigger=1, slots=4)
    t = load_tables(spark, source)
    clean = ledger_load(t)
    daily = (clean.groupBy("txn_date", F.when(F.col("currency") == "VND", "VND").otherwise("FOREIGN").alias("bucket"))
             .agg(F.count(F.lit(1)), F.count_distinct("account_id")))
    assert_same_rows(spark.read.parquet(f"{scratch}/daily").select("txn_date", "bucket", "postings", "accounts")
                     .collect(), daily.collect())
    columns = ["account_id", "currency", "txn_id", "txn_time", "balance"]
    latest = latest_as_of(t.postings(), ["2100-01-01"]).select(columns)
    assert_same_rows(spark.read.parquet(balances).select(columns).collect(), latest.collect())


def test_latest_balances_survive_a_stop_while_slots_are_replaced(spark, scratch):
    from bank import make_tables
    rows = [(i, i, "VND", "2024-05-01 08:00:00", f"{i}.00", "2024-05-02 08:00:00") for i in range(1, 9)]
    ledger = make_tables(spark, ledger=rows).ledger
    table, staging = f"{scratch}/balances", f"{scratch}/staged"
    _upsert_latest(ledger.where("txn_id <= 6"), 0, table, staging, 2)
    _upsert_latest(ledger.where("txn_id > 4"), 1, table, staging, 2)
    # What a stop leaves behind: a table with one of its two slots gone.
    half = f"{scratch}/half"
    spark.read.parquet(table).where("slot = 0").write.partitionBy("slot").parquet(half)
    assert spark.read.parquet(half).count() < 8
    _upsert_latest(ledger.where("txn_id > 4"), 1, half, staging, 2)
    assert sorted(r.account_id for r in spark.read.parquet(half).collect()) == list(range(1, 9))


def test_incremental_merge_resumes_and_replays_harmlessly(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    target, state = f"{scratch}/postings", f"{scratch}/state"
    assert run_incremental_merge(spark, source, target, state, days_per_commit=60, stop_after_commits=3) == 3
    stopped_at = last_committed(spark, state)
    assert stopped_at is not None
    run_incremental_merge(spark, source, target, state, days_per_commit=200)
    # replay everything from scratch state into the same target: nothing is added
    run_incremental_merge(spark, source, target, f"{scratch}/state2", days_per_commit=400)
    cols = ["txn_id", "account_id", "currency", "txn_time", "txn_date", "balance", "loaded_at"]
    got = spark.read.parquet(target).select(*cols).collect()
    expected = ledger_load(load_tables(spark, source)).select(*cols).collect()
    assert len(got) == len(expected)
    assert_same_rows(got, expected)


def test_incremental_merge_takes_postings_that_arrive_later_on_a_merged_day(spark, scratch):
    from vaultline.sources.schemas import LEDGER
    from bank import make_tables
    rows = [(i, 7, "VND", "2024-05-01 08:00:00", "1.00", f"2024-05-02 {8 + i:02d}:00:00") for i in range(1, 7)]
    ledger = make_tables(spark, ledger=rows).ledger
    assert ledger.schema == LEDGER
    for name, n in (("noon", 3), ("night", 6)):
        ledger.where(f"txn_id <= {n}").write.parquet(f"{scratch}/{name}/ledger.parquet")
        run_incremental_merge(spark, f"{scratch}/{name}", f"{scratch}/postings", f"{scratch}/state")
        assert sorted(r.txn_id for r in spark.read.parquet(f"{scratch}/postings").collect()) == list(range(1, n + 1))
