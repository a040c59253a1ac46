"""Replies that arrive several times, against handling one delivery after the other in plain Python."""

from __future__ import annotations

import re
from decimal import Decimal

import duckdb
import pytest

from paysettle.plans import settlement
from tests.test_reply_parser import read_detail, verdict_of


def one_after_the_other(folder):
    def rows(sql):
        return duckdb.sql(re.sub(r"\bFROM (\w+)", rf"FROM '{folder}/\1.parquet'", sql)).fetchall()

    requests = {name: [file_id, done == "X"] for name, file_id, done in rows("SELECT finame, file_id, processed FROM card_requests")}
    types = {r[0] for r in rows("SELECT card_type FROM card_products")}
    lines = {}
    for file_id, num, customer, amount in rows("SELECT DISTINCT file_id, line_num, customer_id, amount FROM card_request_lines"):
        lines.setdefault(file_id, {})[num] = (customer, amount)
    invoices = {}
    for customer, amount in rows("""SELECT customer_id, ohopnamt_gl FROM invoices WHERE ohstatus = 'IN' AND ohinvtype IN (5, 8)
                                    AND ohopnamt_gl > 0 ORDER BY ohxact"""):
        invoices[customer] = invoices.get(customer, 0) + amount  # what is left decides the advance, not the order
    out = []
    for delivery_id, name, content in rows("SELECT delivery_id, finame, content FROM reply_deliveries ORDER BY received, delivery_id"):
        request = requests.get(name)
        file_id, money = (request[0] if request else None), [0, 0, Decimal(0), Decimal(0)]
        if request is None:
            verdict = "unknown_request"
        elif request[1]:
            verdict = "processed"
        elif name[1:2] not in types:
            verdict = "unknown_product"
        elif content is None:
            verdict = "unreadable"
        else:
            text = re.split(r"\r?\n", bytes(content).decode("latin-1"))
            text = text[:-1] if text[-1] == "" else text
            verdict = verdict_of(name, text, {num: amount for num, (_, amount) in lines.get(file_id, {}).items()})
        if verdict == "ok":
            request[1] = True
            declared = int(re.match("[^:]*:([^;]*);", text[0])[1])
            answers = {d[0]: d[2] for d in map(read_detail, text[1:1 + declared])}
            for num, (customer, amount) in lines.get(file_id, {}).items():
                if (answers.get(num) or 0) > 0:
                    money[1] += 1
                    continue
                paid, owed = Decimal(amount) / 100, invoices.get(customer, 0)
                invoices[customer] = max(owed - paid, 0)
                money = [money[0] + 1, money[1], money[2] + paid, money[3] + max(paid - owed, 0)]
        code = {"ok": 0, "wrong_name": -11, "unreadable": -13, "processed": -14}.get(verdict)
        out.append((delivery_id, name, file_id, verdict, code, *money))
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_first_sound_delivery_settles(spark, data_dir, folder):
    root = str(data_dir / folder)
    got = [tuple(r) for r in settlement.run_settle_redelivered_replies(spark, root).collect()]
    want = one_after_the_other(root)
    assert sorted(got) == sorted(want)
    settled = [r[2] for r in got if r[3] == "ok"]
    assert len(settled) == len(set(settled)) > 0
