"""Bank reply admission, parsing, verdicts and reconciliation branches.

Every reply, request and card number here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from paysettle.operators import responses as rs

PRODUCTS = [(1, "E", "414901", "1", "/bank/out/e", "/landing/card/in/e", "2031010", "9999984")]
PRODUCT_SCHEMA = ("pm_id bigint, card_type string, card_prefix string, prgcode string, fbpath string, "
                  "fipath string, glacode string, cagldis string")
REQUEST_SCHEMA = ("file_id bigint, pm_id bigint, entdate date, seq_id bigint, fbname string, fbcount bigint, "
                  "fbamount bigint, finame string, ficount bigint, fiamount bigint, processed string")
LINE_SCHEMA = ("file_id bigint, line_num bigint, customer_id bigint, cardnum string, amount bigint, "
               "entdate date, amount_paid bigint, err_id string, status string")
LANDED_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"
DAY = dt.date(2026, 5, 1)

REPLIES = {
    "IE600101.UMC": "ie600101.umc:1;\n2:c:500:51;\nie600101.umc:500:control_group;\n",
    "IE600102.UMC": "ie600199.umc:0;\nie600102.umc:0:control_group;\n",
    "IE600103.UMC": "ie600103.umc:1;\n1:c:0:00;\n2:c:0:00;\nie600103.umc:0:control_group;\n",
    "IE600104.UMC": "ie600104.umc:0;\nie600104.umc:0:control group:x;\n",
    "IE600105.UMC": "ie600105.umc:0;\nie600105.umc:0:other:x;\n",
    "IE600106.UMC": "ie600106.umc:1;\n1:c:999:51;\nie600106.umc:999:control_group;\n",
    "IE600107.UMC": "",
    "IE600108.UMC": "ie600108.umc:x;\n",
    "IE600109.UMC": "ie600109.umc:2;\n1:c:1a:51;\n",
    "IE600110.UMC": "ie600110.umc:2;\n1:c:100:51;\n1:c::05;\nie600110.umc:7:control_group;\ntrailing text\n",
    "IE600111.UMC": "ie600111.umc:0;\n",
    "IE600112.UMC": "IE600112.UMC:0;\nie600112.umc:0:control_group;\n",
    "IE600113.UMC": "ie600113.umc:0;\nno colon here\n",
}


@pytest.fixture(scope="module")
def parsed(spark):
    products = spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)
    requests = spark.createDataFrame(
        [(k, 1, DAY, k, f"BE6001{k:02d}.UMC", 2, 1000, f"IE6001{k:02d}.UMC", 0, 0, None) for k in range(1, 14)]
        + [(20, 1, DAY, 20, "BE600120.UMC", 1, 1, "IE600120.UMC", 0, 0, "X")], REQUEST_SCHEMA)
    lines = spark.createDataFrame(
        [(k, n, 100 + n, "c", 500 if n == 2 else 100, DAY, 0, "0", None) for k in range(1, 14) for n in (1, 2)],
        LINE_SCHEMA)
    files = {**{f"file:/landing/card/in/e/{n}": t for n, t in REPLIES.items()},
             "file:/landing/card/in/e/IE600120.UMC": "ie600120.umc:0;\nie600120.umc:0:control_group;\n",
             "file:/landing/card/in/e/IE600101.UMC.BAK": REPLIES["IE600101.UMC"],
             "file:/landing/card/in/e/IX600101.UMC": REPLIES["IE600101.UMC"],
             "file:/landing/card/in/e/sub/IE600101.UMC": REPLIES["IE600101.UMC"]}
    landed = spark.createDataFrame(
        [(p, None, len(t), bytearray(t.encode("ascii"))) for p, t in files.items()], LANDED_SCHEMA)
    admitted = rs.admit_response_files(landed, requests, products)
    p = rs.parse_reply_files(admitted)
    details = rs.read_response_files(p)
    verdicts = rs.validate_response_files(p, details, lines)
    return admitted, details, verdicts, lines


def test_admission(parsed):
    admitted = {r.finame: (r.verdict, r.code) for r in parsed[0].collect()}
    assert admitted["IE600101.UMC.BAK"] == ("unknown_request", None)
    assert admitted["IX600101.UMC"] == ("unknown_request", None)
    assert admitted["IE600120.UMC"] == ("processed", -14)
    assert admitted["IE600101.UMC"] == ("admitted", None)
    assert len(admitted) == 16, "a file in a sub-folder of a reply folder is not a reply"


def test_verdicts(parsed):
    got = {r.file_id: (r.verdict, r.code) for r in parsed[2].collect()}
    assert got == {1: ("ok", 0), 2: ("wrong_name", -11), 3: ("wrong_name", -11), 4: ("ok", 0),
                   5: ("tag_failure", None), 6: ("amount_mismatch", None), 7: ("missing_lines", None),
                   8: ("bad_number", None), 9: ("bad_number", None), 10: ("ok", 0),
                   11: ("missing_lines", None), 12: ("wrong_name", -11), 13: ("ok", 0)}


def test_total_mismatch_is_only_a_warning(parsed):
    got = {r.file_id: r.total_mismatch for r in parsed[2].collect()}
    assert got[10] is True and got[1] is False


def test_last_repeated_line_wins_and_reconciliation(parsed, spark):
    _, details, verdicts, lines = parsed
    ok = verdicts.filter("verdict = 'ok'").select("file_id")
    settled = rs.reconcile_response(lines, rs.winning_details(details), ok)
    got = {(r.file_id, r.line_num): (r.outcome, r.amount_paid, r.err_id) for r in settled.collect()}
    assert got[(1, 2)] == ("declined", 0, "51")
    assert got[(1, 1)] == ("paid", 100, "0")
    assert got[(10, 1)] == ("paid", 100, "05"), "the later empty-amount line wins"
    assert got[(4, 1)] == ("paid", 100, "0") and got[(4, 2)] == ("paid", 500, "0")
    assert (2, 1) not in got
    for f in (1, 4, 10, 13):
        paid = sum(v[1] for k, v in got.items() if k[0] == f and v[0] == "paid")
        declined = sum(100 if k[1] == 1 else 500 for k, v in got.items() if k[0] == f and v[0] == "declined")
        assert paid + declined == 600
