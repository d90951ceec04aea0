"""CSV records, amounts, labels and saved state, checked by hand on rows made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plateflow.functions import normalize_label
from plateflow.functions.expressions import cents, round_ratio
from plateflow.plans.incremental import StateFolder
from plateflow.plans.jobs import csv_landing_job
from plateflow.sources.csv_io import CORRUPT, load_csv, load_csv_table
from plateflow.sources.schemas import SCHEMAS
from plateflow.sources.store import write_table


@pytest.mark.parametrize("line_breaks", [True, False])
def test_malformed_csv_records(spark, tmp_path, line_breaks):
    # The second record has a bad date, the third lacks a field and the fourth has one too many.
    lines = ['"a","day","n"', 'x,2025-01-02,1', 'y,2025-13-45,2', 'z,2025-01-02', 'w,2025-01-02,3,4', '\\N,,5', '"",2025-01-03,6']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    schema = spark.createDataFrame([], "a string, day date, n int").schema
    good, bad, read, malformed = load_csv_table(spark, str(tmp_path / "in"), schema, str(tmp_path / "parsed"), line_breaks, "\\N")
    assert (read, malformed) == (6, 3)
    assert sorted((repr(r.a), r.n) for r in good.collect()) == [("''", 6), ("'x'", 1), ("None", 5)]
    assert good.select("a").count() == good.count() == 3
    assert {r[CORRUPT].strip() for r in bad.collect()} == set(lines[2:5])


def test_null_text_is_a_choice(spark, tmp_path):
    (tmp_path / "part.csv").write_text('a,b\n\\N,\n"\\N",""\n', encoding="utf-8")
    schema = spark.createDataFrame([], "a string, b string").schema
    assert [tuple(r)[:2] for r in load_csv(spark, str(tmp_path), schema).collect()] == [("\\N", None), ("\\N", "")]
    assert [r.a for r in load_csv(spark, str(tmp_path), schema, null_text="\\N").collect()] == [None, None]


#: Order records, sound ones and one for each kind of fault, with the reasons expected.
FAULTS = [
    ('7,1,2025-03-01,"10:00:00",\\N,12.50,"card",1,30,1,2025-03-01 10:00:00.000001', None),
    ('"8","1","2025-03-01"," 10:00:00 ","\\N","-0.5","",1,30,1,"2025-03-01 10:00:00"', None),
    ('"9,""9""",1,2025-03-01,10:00:00,5,1,card,1,30,1,2025-03-01 10:00:00', "order_id:type"),
    ("10,1,2025-02-30,10:00:00,5,1,card,1,30,1,2025-03-01 10:00:00", "order_date:type"),
    ("11,1,2025-03-01,10:00:00,5,1.555,card,1,3000000000,1,2025-03-01 10:00:00", "delivery_time_min:type,order_value:type"),
    ("12,1,2025-03-01,10:00:00,,1,card,1,30,1,2025-03-01 10:00:00", "restaurant_id:type"),
    ("13,1,2025-03-01,10:00:00,5,1,card,1,30,1", "record:fields"),
    ("14,1,2025-03-01,10:00:00,5,1,card,1,30,1,2025-03-01 10:00:00,x", "record:fields"),
    ('15,\\N,2025-03-01,7:05,5,1,"two\nlines and more than fifty characters in one single field",1,30,1,2025-03-01 10:00:00',
     "order_time:time,payment_method:width,user_id:null"),
    ("16, 1,2025-03-01,10:00:00,5,1,card,1,30,1,2025-03-01 10:00:00", "user_id:type"),
    ("17", "record:fields"),
]


def test_each_kind_of_fault_sets_a_record_aside(spark, tmp_path):
    header = ",".join(SCHEMAS["food_orders"].fieldNames())
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part.csv").write_text("\r\n".join([header, *(r for r, _ in FAULTS)]), encoding="utf-8", newline="")
    valid, rejected = csv_landing_job(spark, {"food_orders": str(tmp_path / "in")}, str(tmp_path / "out"))["food_orders"]
    assert {r.record: r.reasons for r in rejected.collect()} == {r: why for r, why in FAULTS if why}
    rows = {r.order_id: r for r in valid.collect()}
    assert set(rows) == {7, 8} and valid.select("user_id").count() == 2 and valid.schema == SCHEMAS["food_orders"]
    assert (rows[7].order_value, rows[7].restaurant_id, rows[7].loaded_at.microsecond) == (Decimal("12.50"), None, 1)
    assert (rows[8].order_time, rows[8].restaurant_id, rows[8].payment_method) == (" 10:00:00 ", None, "")
    with pytest.raises(ValueError, match="has the columns"):
        csv_landing_job(spark, {"restaurants": str(tmp_path / "in")}, str(tmp_path / "other"))


def test_means_of_large_amounts_are_exact(spark):
    rows = spark.createDataFrame([(Decimal("59999999999.94"), 600), (Decimal("-0.05"), 10), (Decimal("1.00"), 0)], "revenue decimal(20,2), orders int")
    found = rows.select(round_ratio(cents(F.col("revenue")), F.col("orders") * 100, 6).alias("mean")).collect()
    assert [r.mean for r in found] == [Decimal("99999999.999900"), Decimal("-0.005000"), None]


def test_accents_beyond_latin_letters(spark):
    rows = spark.createDataFrame([("Huế ",), ("Ésterhaven",), ("Ésterhaven",)], "city string")
    assert [r[0] for r in rows.select(normalize_label(F.col("city"))).collect()] == ["hue", "esterhaven", "esterhaven"]


def test_unreadable_state_is_not_empty_state(spark, tmp_path):
    state = StateFolder(spark, str(tmp_path / "state"))
    assert state.latest() is None
    state.record("1")
    assert state.latest() == "1"
    with open(os.path.join(state.versions_path, "part-broken.parquet"), "w", encoding="utf-8") as file:
        file.write("not parquet")
    with pytest.raises(Exception, match="parquet|Parquet|PARQUET"):
        state.latest()


def test_stored_ids_are_packed(spark, tmp_path):
    ids = spark.range(0, 20_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("event_id"))
    stored = write_table(ids, str(tmp_path / "ids"))
    assert stored.count() == 20_000
    size = sum(part.stat().st_size for part in (tmp_path / "ids").glob("*.parquet"))
    assert size < 0.75 * 20_000 * 32
