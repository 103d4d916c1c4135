"""Jobs over small tables made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.functions.linalg import moments
from tabforge.plans import cars, policies, transfers
from tabforge.sources.tables import SCHEMAS
from tabforge.streaming.transfers import new_deliveries


def write_table(spark, folder, name, rows):
    """``rows`` of some columns as a whole table; other columns are NULL."""
    schema = SCHEMAS[name]
    full = [tuple(row.get(f) for f in schema.names) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_specs_from_listing_texts(spark, tmp_path):
    cases = [
        ("300.0HP 3.7L V6 Cylinder Engine Gasoline Fuel", "8-Speed A/T", (300.0, 3.7, 6, None, 8)),
        ("3.5L V6 24V GDI DOHC", "10 -speed", (None, 3.5, 6, None, 10)),
        ("24V engine 250 hp 2 l 4 CYLINDER", "Automatic", (250.0, 2.0, 4, None, None)),
        ("100.0 kWh Electric 536HPs 4Liter", "7-Speeds", (None, None, None, 100.0, None)),
        ("\u2013", None, (None, None, None, None, None)),
        ("99999999999 Cylinder 1.5 Cylinder 5HP 6HP", "1-Speed 2-Speed", (5.0, None, None, None, 1)),
    ]
    root = write_table(spark, tmp_path, "car_listings",
                       [{"id": i, "engine": e, "transmission": t} for i, (e, t, _) in enumerate(cases)])
    got = [tuple(row)[1:] for row in cars.vehicle_specs(spark, root).orderBy("id").collect()]
    assert got == [want for *_, want in cases]


def test_one_payee_with_most_transfers(spark, tmp_path):
    pick = np.random.default_rng(3)
    rows = [{"txn_id": i, "step": int(pick.integers(1, 80)), "amount": 1.0 if i % 9 else None,
             "nameOrig": f"C{pick.integers(0, 40)}" if i % 7 else None,
             "nameDest": pick.choice(["busy", "busy", "busy", "C1", None])} for i in range(1500)]
    rows.append(rows[5])
    root = write_table(spark, tmp_path, "transactions", rows)
    got = {r.txn_id: (r.n_received, r.amount_received, r.n_payers) for r in transfers.payee_history(spark, root).collect()}
    for row in rows[:-1]:
        earlier = [r for r in rows[:-1] if row["nameDest"] and r["nameDest"] == row["nameDest"]
                   and 1 <= row["step"] - r["step"] <= 24]
        assert got[row["txn_id"]] == (len(earlier), sum(r["amount"] or 0 for r in earlier),
                                      len({r["nameOrig"] for r in earlier if r["nameOrig"]}))


def test_stored_model_prices_alike(spark, data_root):
    got = policies.model_store(spark, f"{data_root}/sf0.001")
    assert got.where("not identical or fitted_prediction < 0 or fitted_prediction is null").isEmpty()
    assert got.count() == spark.read.parquet(f"{data_root}/sf0.001/policies.parquet").count()


@pytest.mark.parametrize("value", [7.7, 3.3, 36.6, 19.99, 0.0])
def test_constant_columns_have_no_spread(spark, value):
    df = spark.range(1000).select(F.lit(value).alias("a"), (F.col("id") * 1e-3 + 1e3).alias("b"))
    spread = moments(df, ["a", "b"]).spread()
    assert spread[0] == 0 and spread[1] == pytest.approx(np.std(np.arange(1000) * 1e-3), rel=1e-3)


def test_deliveries_are_known_in_any_time_zone(spark, tmp_path):
    batch = spark.createDataFrame([(i,) for i in range(30)], "txn_id long").withColumn(
        "ingested_at", F.timestamp_seconds(F.col("txn_id") * 3600))
    assert new_deliveries(batch, 0, str(tmp_path)).count() == 30
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert new_deliveries(batch, 1, str(tmp_path)).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
