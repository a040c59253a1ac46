"""Reply admission, parsing and verdicts against a plain Python reading of the rules,
over every landed reply file of the test tables."""

from __future__ import annotations

import re

import duckdb
import pytest

from paysettle.plans import settlement

INTEGER = re.compile(r"^-?[0-9]{1,18}$")


def _int(text):
    return int(text) if text is not None and INTEGER.match(text) else None


def _before(text, sep):
    return text[:text.index(sep)] if text is not None and sep in text else None


def _between(text, left, right):
    if text is None or left not in text:
        return None
    rest = text[text.index(left) + 1:]
    return rest[:rest.index(right)] if right in rest else None


def read_detail(line):
    parts = line.split(":")
    amount_text = parts[2] if len(parts) >= 3 else None
    after = ":".join(parts[3:]) if len(parts) >= 4 else None
    err = after[:after.index(";")] if after is not None and ";" in after else None
    bad = _int(parts[0]) is None or (amount_text not in (None, "") and _int(amount_text) is None)
    return _int(parts[0]), parts[1] if len(parts) >= 2 else None, _int(amount_text), err, bad


def verdict_of(finame, lines, request_amounts):
    header = lines[0] if lines else None
    if header is None:
        return "missing_lines"
    declared = _int(_between(header, ":", ";"))
    if declared is None:
        return "bad_number"
    name = finame.lower()
    if _before(header, ":") is not None and _before(header, ":") != name:
        return "wrong_name"
    details = [read_detail(x) for x in lines[1:1 + max(declared, 0)]]
    if any(d[4] for d in details):
        return "bad_number"
    if len(details) < declared:
        return "missing_lines"
    footer = lines[declared + 1] if declared >= 0 and len(lines) >= declared + 2 else None
    if footer is None:
        return "missing_lines"
    if _before(footer, ":") is not None and _before(footer, ":") != name:
        return "wrong_name"
    parts = footer.split(":")
    if len(parts) >= 4 and parts[2] != "control group":
        return "tag_failure"
    winners = {}
    for d in details:
        if d[0] is not None:
            winners[d[0]] = d
    for num, d in winners.items():
        if d[2] is not None and d[2] > 0 and num in request_amounts and request_amounts[num] != d[2]:
            return "amount_mismatch"
    return "ok"


def expected(folder):
    con = duckdb.connect()
    fipaths = {"file:" + r[0] for r in con.execute(
        f"SELECT fipath FROM read_parquet('{folder}/card_products.parquet')").fetchall()}
    types = {r[0]: r[1] for r in con.execute(
        f"SELECT card_type, pm_id FROM read_parquet('{folder}/card_products.parquet')").fetchall()}
    requests = {r[0]: (r[1], r[2]) for r in con.execute(
        f"SELECT finame, file_id, processed FROM read_parquet('{folder}/card_requests.parquet')").fetchall()}
    amounts = {}
    for file_id, line_num, amount in con.execute(
            f"SELECT DISTINCT file_id, line_num, amount FROM read_parquet('{folder}/card_request_lines.parquet')"
    ).fetchall():
        amounts.setdefault(file_id, {})[line_num] = amount
    out = {}
    for path, content in con.execute(
            f"SELECT path, content FROM read_parquet('{folder}/landed_files.parquet')").fetchall():
        folder_part, name = path.rsplit("/", 1)
        if folder_part not in fipaths:
            continue
        if name not in requests:
            out[path] = "unknown_request"
        elif requests[name][1] == "X":
            out[path] = "processed"
        elif name[1:2] not in types:
            out[path] = "unknown_product"
        else:
            pieces = re.split(r"\r?\n", bytes(content).decode("latin-1"))
            if pieces and pieces[-1] == "":
                pieces = pieces[:-1]
            out[path] = verdict_of(name, pieces, amounts.get(requests[name][0], {}))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reply_verdicts_match_a_plain_reading(spark, data_dir, folder):
    root = str(data_dir / folder)
    got = {r.path: r.verdict for r in settlement.run_reply_file_verdicts(spark, root).collect()}
    assert got == expected(root)


def test_settlement_allocations_match_the_sequential_loop(spark, data_dir):
    from decimal import Decimal

    from tests.test_allocation import sequential
    root = str(data_dir / "sf0.01")
    con = duckdb.connect()
    verdicts = expected(root)
    requests = {r[0]: r[1] for r in con.execute(
        f"SELECT finame, file_id FROM read_parquet('{root}/card_requests.parquet')").fetchall()}
    contents = dict(con.execute(f"SELECT path, content FROM read_parquet('{root}/landed_files.parquet')").fetchall())
    declined = set()
    ok_files = set()
    for path, verdict in verdicts.items():
        if verdict != "ok":
            continue
        file_id = requests[path.rsplit("/", 1)[1]]
        ok_files.add(file_id)
        lines = re.split(r"\r?\n", bytes(contents[path]).decode("latin-1"))
        declared = _int(_between(lines[0], ":", ";"))
        winners = {}
        for line in lines[1:1 + declared]:
            d = read_detail(line)
            winners[d[0]] = d
        declined |= {(file_id, n) for n, d in winners.items() if d[2] is not None and d[2] > 0}
    paid = sorted((f, n, c, a) for f, n, c, a in con.execute(
        f"SELECT DISTINCT file_id, line_num, customer_id, amount FROM read_parquet('{root}/card_request_lines.parquet')"
    ).fetchall() if f in ok_files and (f, n) not in declined)
    receipts, key_of = {}, {}
    for i, (f, n, c, a) in enumerate(paid):
        receipts.setdefault(c, []).append((i, a))
        key_of[i] = (f, n)
    invoices = {}
    for x, c, a in con.execute(
            f"SELECT ohxact, customer_id, CAST(ohopnamt_gl * 100 AS BIGINT) FROM read_parquet('{root}/invoices.parquet') "
            "WHERE ohstatus = 'IN' AND ohinvtype IN (5, 8) AND ohopnamt_gl > 0 ORDER BY ohxact").fetchall():
        invoices.setdefault(c, []).append((x, a))
    want = set()
    for c, rc in receipts.items():
        for i, x, v, closes in sequential(invoices.get(c, []), rc, True):
            want.add((*key_of[i], x, Decimal(v) / 100, closes))
    _, s = settlement._settle(spark, root)
    keys = {r.caxact: (r.file_id, r.line_num) for r in s.receipts.collect()}
    got = {(*keys[r.caxact], r.ohxact, r.allocated, r.closes_invoice) for r in s.allocations.collect()}
    assert got == want and len(keys) == len(paid)
