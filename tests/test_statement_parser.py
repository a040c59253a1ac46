"""Statement decoding, classification and field cutting against a plain Python parser
run over every landed statement line of the test tables."""

from __future__ import annotations

import re
from decimal import Decimal

import duckdb
import pytest

from paysettle.plans import statements

ROOT = "file:/landing/cash/"
SOURCES = {"center/bank_1": ("center", "1"), "center/bank_3": ("center", "3"),
           "center/bank_4": ("center", "4"), "east/east_1": ("east", None)}
AMOUNT = re.compile(r"^-?[0-9]{1,5}(\.[0-9]{1,2})?$")
INTEGER = re.compile(r"^-?[0-9]{1,18}$")


def at(line: str, pos: int) -> str:
    return line[pos - 1] if len(line) >= pos else " "


def cut(line: str, start: int, end: int) -> str:
    return line.ljust(end)[start - 1:end]


def text_field(raw: str):
    raw = raw.rstrip(" ")
    return raw or None


def parse(layout: str, digit, line: str):
    if layout == "center":
        header = at(line, 7) == "U" and at(line, 11) == digit
        detail = at(line, 1) == "|" and at(line, 51) != "0" and at(line, 62) == " " and at(line, 7) != " "
        custcode, phone, amount = cut(line, 28, 47), text_field(cut(line, 54, 60)), cut(line, 62, 71)
    else:
        header = at(line, 55) == "3" and at(line, 56) == "3"
        detail = at(line, 7) == ":" and at(line, 8) == " "
        custcode, amount = cut(line, 37, 46), cut(line, 91, 97)
        phone = cut(line, 48, 73).split(" ")[0] if at(line, 48) != " " else None
        phone = phone or None
    num = cut(line, 3, 5).strip()
    amount = amount.strip()
    error = ("line_num" if num and not INTEGER.match(num) else
             "amount" if amount and not AMOUNT.match(amount) else None)
    fields = (int(num) if INTEGER.match(num) else None, text_field(custcode), phone,
              Decimal(amount).quantize(Decimal("0.01")) if AMOUNT.match(amount) else None, error)
    return header, detail, fields


def expected_records(folder: str):
    con = duckdb.connect()
    rows = con.execute(f"SELECT path, content FROM read_parquet('{folder}/landed_files.parquet')").fetchall()
    out = {}
    for path, content in rows:
        if not path.startswith(ROOT):
            continue
        name = path.rsplit("/", 1)[1]
        source = path[len(ROOT):].rsplit("/", 1)[0] if "/" in path[len(ROOT):] else ""
        if name.endswith(".proc") or name == "payments.fifo" or source not in SOURCES:
            continue
        layout, digit = SOURCES[source]
        text = bytes(content).decode("cp866")
        pieces = re.split(r"\r?\n", text)
        if pieces and pieces[-1] == "":
            pieces = pieces[:-1]
        for i, line in enumerate(pieces, start=1):
            out[(path, i)] = parse(layout, digit, line)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_match_a_plain_parser(spark, data_dir, folder):
    root = str(data_dir / folder)
    want = expected_records(root)
    _, records = statements.statement_records(statements.Tables(spark, root).landed_files)
    got = {}
    for r in records.collect():
        fields = (r.line_num, r.custcode, r.phone_number, r.amount, r.error)
        got[(r.path, r.line_no)] = (r.is_header, r.is_detail, fields)
    assert set(got) == set(want)
    for key, (header, detail, fields) in want.items():
        g_header, g_detail, g_fields = got[key]
        assert (g_header, g_detail) == (header, detail), key
        if detail:
            assert g_fields == fields, key


def expected_payments(records: dict):
    """Accepted payments by the load rules: ids in (path, line_no) order, nearest header
    at or above, then conversion, NOT NULL, length, foreign key and first-wins key."""
    headers = sorted(k for k, (h, _, _) in records.items() if h)
    ids = {k: i for i, k in enumerate(headers, start=1)}
    rejected = {ids[k] for k in headers if len(k[0].rsplit("/", 1)[1]) > 15}
    by_path = {}
    for path, line_no in headers:
        by_path.setdefault(path, []).append(line_no)
    accepted, seen = {}, set()
    for key in sorted(k for k, (_, d, _) in records.items() if d):
        path, line_no = key
        above = [n for n in by_path.get(path, []) if n <= line_no]
        file_id = ids[(path, max(above))] if above else 0
        line_num, custcode, phone, amount, error = records[key][2]
        if error is not None or line_num is None or amount is None:
            continue
        if (custcode and len(custcode) > 24) or (phone and len(phone) > 7):
            continue
        if file_id == 0 or file_id in rejected:
            continue
        if (file_id, line_num) in seen:
            continue
        seen.add((file_id, line_num))
        accepted[(file_id, line_num)] = (amount, phone, custcode, path, line_no)
    return accepted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_payments_match_the_load_rules(spark, data_dir, folder):
    root = str(data_dir / folder)
    want = expected_payments(expected_records(root))
    loaded = statements.ingest_statements(statements.Tables(spark, root).landed_files)
    got = {(r.file_id, r.line_num): (r.amount, r.phone_number, r.custcode, r.path, r.line_no)
           for r in loaded.payments.collect()}
    assert got == want


def test_cash_posting_matches_a_sequential_loop(spark, data_dir):
    from paysettle.plans.statements import post_statements, resolve
    from paysettle.sources.store import RunStore
    from tests.test_allocation import sequential
    root = str(data_dir / "sf0.01")
    t = statements.Tables(spark, root)
    store = RunStore.fresh(spark, "test-cash-posting")
    loaded = statements.ingest_statements(t.landed_files, store=store)
    files = store.write("checked", statements.check_statements(loaded.payment_files, loaded.payments).payment_files)
    payments = store.write("resolved", resolve(loaded.payments, t.billing_accounts, t.contract_services).payments)
    checked = {r.file_id for r in files.collect() if r.file_status == "01"}
    responsible = {r.customer_id for r in t.billing_accounts.collect() if r.paymntresp == "X"}
    todo = sorted((r.file_id, r.line_num, r.customer_id, int(r.amount * 100)) for r in payments.collect()
                  if r.file_id in checked and r.customer_id is not None and r.processed is None
                  and r.customer_id in responsible and r.amount > 0)
    open_items = {}
    for r in t.invoices.filter("ohstatus = 'IN' AND ohopnamt_gl > 0").select(
            "ohxact", "customer_id", "ohopnamt_gl").orderBy("ohxact").collect():
        open_items.setdefault(r.customer_id, []).append((r.ohxact, int(r.ohopnamt_gl * 100)))
    kinds, paying, key_of, before = {}, {}, {}, {}
    for i, (f, n, c, a) in enumerate(todo):
        total = sum(v for _, v in open_items.get(c, []))
        kind = "payment" if before.get(c, 0) < total else "advance"
        before[c] = before.get(c, 0) + a
        kinds[(f, n)] = kind
        key_of[i] = (f, n)
        if kind == "payment":
            paying.setdefault(c, []).append((i, a))
    want = {(*key_of[i], x, Decimal(v) / 100) for c, rc in paying.items()
            for i, x, v, _ in sequential(open_items.get(c, []), rc, False)}
    posted = post_statements(files, payments, t.invoices, t.billing_accounts, store=store, prefix="posted_")
    got_kinds = {(r.file_id, r.line_num): r.outcome for r in posted.outcomes.collect()
                 if r.outcome in ("payment", "advance")}
    assert got_kinds == kinds
    keys = {r.caxact: (r.file_id, r.line_num) for r in posted.receipts.collect()}
    got = {(*keys[r.caxact], r.ohxact, r.allocated) for r in posted.allocations.collect()}
    assert got == want
