"""Restart behaviour of the transfer streams on small made-up landing files."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tabforge.sources.tables import SCHEMAS
from tabforge.streaming import transfers as streams

COLS = [f.name for f in SCHEMAS["transactions"].fields]


def _rows(start_id, n, hour, late=False):
    """Made-up transfers: every third one is redelivered within the same second."""
    base = dt.datetime(2026, 1, 1, hour, tzinfo=dt.timezone.utc)
    out = []
    for i in range(n):
        tid = start_id + i
        row = {"txn_id": tid, "step": 1 if late else hour + 1, "type": [" cash_out", "PAYMENT"][i % 2],
               "amount": float(10 * i), "nameOrig": f"C{i}", "oldbalanceOrg": 0.0,
               "newbalanceOrig": 0.0, "nameDest": "C0", "oldbalanceDest": 0.0,
               "newbalanceDest": 0.0, "isFraud": int(i % 5 == 0), "isFlaggedFraud": 0,
               "ingested_at": base + dt.timedelta(seconds=i)}
        out.append(row)
        if i % 3 == 0:
            out.append(dict(row))
    return out


def _write(folder, name, rows):
    schema = pa.schema([("txn_id", pa.int64()), ("step", pa.int32()), ("type", pa.string()),
                        ("amount", pa.float64()), ("nameOrig", pa.string()),
                        ("oldbalanceOrg", pa.float64()), ("newbalanceOrig", pa.float64()),
                        ("nameDest", pa.string()), ("oldbalanceDest", pa.float64()),
                        ("newbalanceDest", pa.float64()), ("isFraud", pa.int32()),
                        ("isFlaggedFraud", pa.int32()), ("ingested_at", pa.timestamp("us", "UTC"))])
    table = pa.Table.from_pandas(pd.DataFrame(rows)[COLS], schema=schema, preserve_index=False)
    pq.write_table(table, os.path.join(folder, name))


def test_dedup_and_hourly_survive_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _write(landing, "a.parquet", _rows(0, 30, 1))
    _write(landing, "b.parquet", _rows(30, 30, 2))
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    deltas, ck2 = str(tmp_path / "deltas"), str(tmp_path / "ck2")
    streams.run_dedup(spark, str(landing), table, ck, max_files_per_trigger=1)
    streams.run_hourly(spark, str(landing), deltas, ck2, max_files_per_trigger=1)
    # A later file holds late rows (event hour 1 arriving at hour 5) and is read after a restart.
    _write(landing, "c.parquet", _rows(60, 30, 5, late=True))
    streams.run_dedup(spark, str(landing), table, ck, max_files_per_trigger=1)
    streams.run_hourly(spark, str(landing), deltas, ck2, max_files_per_trigger=1)
    # Running again with nothing new changes nothing.
    streams.run_dedup(spark, str(landing), table, ck)
    streams.run_hourly(spark, str(landing), deltas, ck2)
    out = spark.read.parquet(table)
    assert out.count() == 90 and out.select("txn_id").distinct().count() == 90
    totals = {(r.step, r.type): r.n_transfers for r in
              streams.hourly_totals(spark, deltas).collect()}
    assert sum(totals.values()) == 90
    assert totals[(1, "CASH_OUT")] == 15 and totals[(1, "PAYMENT")] == 15
    assert totals[(2, "CASH_OUT")] == 15 and totals[(3, "PAYMENT")] == 15


def test_files_landing_in_reverse_order_lose_nothing(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    deltas, ck2 = str(tmp_path / "deltas"), str(tmp_path / "ck2")
    # Made-up deliveries: the newer file lands first, the older one after a restart, and a third
    # repeats some of both.
    for name, rows in (("new", _rows(30, 30, 9)), ("old", _rows(0, 30, 1)),
                       ("again", _rows(0, 30, 1)[:10] + _rows(30, 30, 9)[:10])):
        _write(landing, f"{name}.parquet", rows)
        streams.run_dedup(spark, str(landing), table, ck)
        streams.run_hourly(spark, str(landing), deltas, ck2)
    ids = [r.txn_id for r in spark.read.parquet(table).select("txn_id").collect()]
    assert sorted(ids) == list(range(60))
    assert sum(r.n_transfers for r in streams.hourly_totals(spark, deltas).collect()) == 60
