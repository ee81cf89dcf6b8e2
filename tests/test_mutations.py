from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from atelier.operators import mutations as mu
from atelier.operators.records import validate_records
from atelier.sources.tables import SPECS, define_table

CLIENT_DEFAULTS = {"is_problem_client": False, "created_at": mu.NOW, "updated_at": mu.NOW}
AS_OF = dt.datetime(2025, 3, 1, 12, 0)


def _clients(spark):
    rows = [(1, "Ann", "Lee", "ann@x.org", "1", False, None, AS_OF, AS_OF),
            (7, "Bo", "Kim", "bo@x.org", "2", True, None, AS_OF, AS_OF)]
    return spark.createDataFrame(rows, SPECS["studio_clients"].schema)


def test_insert_checks_in_order_numbers_after_the_high_water_mark(spark):
    table = _clients(spark)
    # Made-up offered rows: one fine, a missing name, a taken e-mail, a repeat within the batch,
    # a NULL e-mail that breaks the required rule before uniqueness.
    offered = spark.createDataFrame([
        (1, "Cy", "Ng", "cy@x.org", "3"),
        (2, None, "Oz", "oz@x.org", "4"),
        (3, "Di", "Wu", "bo@x.org", "5"),
        (4, "Ed", "Po", "cy@x.org", "6"),
        (5, "Fa", "Ro", None, "7"),
        (6, "Gi", "Su", "gi@x.org", "8"),
    ], "seq long, first_name string, last_name string, email string, phone string")
    res = mu.insert_rows(table, offered, SPECS["studio_clients"], id_col="client_id",
                         high_water=10, order=["seq"], defaults=CLIENT_DEFAULTS,
                         rules={"phone_digits": F.col("phone").rlike("^[0-9]+$")},
                         unique=["email"], as_of=AS_OF)
    accepted = {r.email: r for r in res.accepted.collect()}
    assert sorted(accepted) == ["cy@x.org", "gi@x.org"]
    assert accepted["cy@x.org"].client_id == 11 and accepted["gi@x.org"].client_id == 12
    assert accepted["cy@x.org"].is_problem_client is False and accepted["cy@x.org"].created_at == AS_OF
    reasons = {r.first_name: r.reason for r in res.rejected.collect()}
    assert reasons == {None: "missing_first_name", "Di": "duplicate_email", "Ed": "duplicate_email",
                       "Fa": "missing_email"}
    assert res.table.count() == 4


def test_explicit_null_is_kept_and_absent_column_takes_default(spark):
    rows = spark.createDataFrame([("A", None)], "first_name string, is_problem_client boolean")
    out = mu.apply_defaults(rows, SPECS["studio_clients"], CLIENT_DEFAULTS, AS_OF).first()
    assert out.is_problem_client is None and out.updated_at == AS_OF and out.client_id is None


def test_reload_renumbers_from_one(spark, tmp_path):
    df = _clients(spark).withColumn("client_id", F.col("client_id") * 100)
    back = mu.reload_table(df, str(tmp_path / "clients"), "client_id", ["email"])
    assert sorted((r.email, r.client_id) for r in back.collect()) == [("ann@x.org", 1), ("bo@x.org", 2)]


def test_records_are_checked_and_typed(spark):
    # Made-up create requests.
    bodies = [
        json.dumps({"client_id": 1, "room_id": "2", "photographer_id": 3, "tariff_package_id": 4,
                    "session_date": "2025-05-01", "session_start_time": "10:00:00",
                    "session_end_time": "12:30", "total_price": 1500.5}),
        json.dumps({"client_id": 1.5, "room_id": 2, "session_date": "01.05.2025",
                    "session_start_time": "25:00", "session_end_time": "12:00",
                    "total_price": "cheap", "status": None}),
        "[1, 2]",
        '{"client_id": 1,',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    out = {r.i: r for r in validate_records(df, "body", "booking").collect()}
    assert out[0].valid and out[0].errors == []
    rec = out[0].record
    assert (rec.room_id, rec.session_start_time, rec.session_end_time, rec.status) == (2, 36000, 45000, "new")
    assert rec.total_price == 1500.5 and rec.session_date == dt.date(2025, 5, 1)
    assert set(out[1].errors) == {"client_id:bad_type", "photographer_id:missing",
                                  "tariff_package_id:missing", "session_date:bad_type",
                                  "session_start_time:bad_type", "total_price:bad_type"}
    assert out[1].record.status is None      # an explicit null is not replaced by the default
    assert out[2].errors == ["record:not_an_object"] and out[3].errors == ["record:not_an_object"]


def test_client_records_check_email_and_default_the_flag(spark):
    bodies = [json.dumps({"first_name": "A", "last_name": "B", "email": "a@b.co", "phone": "1"}),
              json.dumps({"first_name": "A", "last_name": "B", "email": "not mail", "phone": "1",
                          "is_problem_client": "maybe"})]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = validate_records(df, "body", "client").orderBy("body").collect()
    by_valid = {r.valid: r for r in got}
    assert by_valid[True].record.is_problem_client is False
    assert set(by_valid[False].errors) == {"email:bad_email", "is_problem_client:bad_type"}


def test_define_table_creates_typed_table_once(spark, tmp_path):
    loc = str(tmp_path / "rooms")
    t = define_table(spark, SPECS["studio_rooms"], loc)
    assert [f.dataType for f in t.schema.fields] == [f.dataType for f in SPECS["studio_rooms"].schema.fields]
    spark.createDataFrame([(1, "A", 3, None, "available", Decimal("10.00"), None, None)],
                          SPECS["studio_rooms"].schema).write.mode("append").insertInto("studio_rooms")
    again = define_table(spark, SPECS["studio_rooms"], loc)
    assert again.count() == 1
    assert define_table(spark, SPECS["studio_rooms"], loc, replace=True).count() == 1
    spark.sql("DROP TABLE IF EXISTS studio_rooms")
