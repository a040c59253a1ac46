"""Payments that went to today's owner of a recycled phone number."""

import os
from datetime import date, datetime

import duckdb

from paysettle.operators.identity import MISDIRECTED_PHONE_PAYMENTS_SQL, misdirected_phone_payments
from paysettle.plans import statements

DAY = datetime(2026, 5, 10, 8, 0)


def test_owner_on_the_day_of_the_statement(spark):
    services = spark.createDataFrame([
        (1, "501111111", datetime(2020, 1, 1), date(2026, 5, 10)),  # given up on the day itself
        (2, "501111111", datetime(2026, 5, 10, 23, 0), None),  # taken over later that day
        (3, "502222222", datetime(2020, 1, 1), date(2026, 5, 11)),
        (4, "502222222", datetime(2026, 5, 11), None),
        (6, "503333333", datetime(2020, 1, 1), date(2026, 6, 1)),
        (5, "503333333", datetime(2020, 1, 1), date(2026, 6, 1)),
        (7, "504444444", datetime(2026, 5, 11), None),
    ], "customer_id long, dn_num string, cs_activ_date timestamp, cs_deactiv_date date")
    resolved = spark.createDataFrame([
        (1, 1, "1111111", 2, "phone"),  # right
        (1, 2, "2222222", 4, "phone"),  # belonged to 3
        (1, 3, "3333333", None, None),  # nobody now, two owners then
        (1, 4, "4444444", 7, "phone"),  # nobody's then
        (1, 5, "5555555", None, None),  # never known
        (1, 6, "2222222", 9, "code"),  # found by code
        (1, 7, None, None, None),
    ], "file_id long, line_num long, phone_number string, customer_id long, matched_by string").selectExpr(
        "*", "cast(10 as decimal(18,2)) as amount")
    files = spark.createDataFrame([(1, DAY)], "file_id long, modification_time timestamp")
    rows = misdirected_phone_payments(resolved, files, services).orderBy("line_num").collect()
    assert [(r.line_num, r.credited_to, r.owner_id, r.owners) for r in rows] == [
        (2, 4, 3, 1), (3, None, 5, 2), (4, 7, None, 0)]
    assert {r.pay_day for r in rows} == {DAY.date()}


def test_whole_statements_equal_sql(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t, _, loaded, _, resolved = statements._resolved(spark, root, statements.DEFAULT_AS_OF, "misdirected")
    found = misdirected_phone_payments(resolved, loaded.payment_files, t.contract_services).toPandas()
    db = duckdb.connect()
    db.register("resolved_payments", resolved.toPandas())
    db.register("payment_files", loaded.payment_files.select("file_id", "modification_time").toPandas())
    db.register("contract_services", t.contract_services.toPandas())
    wanted = db.execute(MISDIRECTED_PHONE_PAYMENTS_SQL).fetchall()

    def key(rows):
        return sorted((int(r[0]), int(r[1]), r[2], r[3], str(r[4])[:10], *(None if x is None or x != x else int(x) for x in r[5:]))
                      for r in rows)

    assert len(found) > 0
    assert key(found.itertuples(index=False)) == key(wanted)
