"""Physical plans: no Python evaluation, no Cartesian product, no single-task exchange
over data that grows with the input, and filters and columns pushed to the scan."""

from __future__ import annotations

from decimal import Decimal

import pytest

from paysettle.operators import identity, ledger
from paysettle.plans import requests as pr, statements
from paysettle.sources.tables import Tables

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "Exchange SinglePartition")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def _check(df):
    plan = physical(df)
    for word in BANNED:
        assert word not in plan, word
    return plan


def test_debit_selection_plan(tables):
    plan = _check(pr.debits(tables))
    assert "PushedFilters: [IsNotNull(pm_id), EqualTo(pm_id,1)" in plan
    assert "ReadSchema: struct<customer_id:bigint,ohopnamt_gl:decimal(18,2)>" in plan


def test_statement_line_plan_has_no_shuffle_of_lines(tables):
    _, records = statements.statement_records(tables.landed_files)
    plan = _check(records)
    assert "Exchange hashpartitioning" not in plan
    assert "StringStartsWith(path,file:/landing/cash/)" in plan


def test_payer_resolution_plan(spark, tables):
    payments = spark.createDataFrame([(1, 1, "2.1", "0000001", None, None)],
                                     "file_id bigint, line_num bigint, custcode string, phone_number string, "
                                     "customer_id bigint, processed string")
    _check(identity.resolve_payers(payments, tables.billing_accounts, tables.contract_services))


def test_allocation_plan_is_partitioned_by_customer(spark, tables):
    receipts = spark.createDataFrame([(1, 1, Decimal("10.00")), (2, 5, Decimal("3.00"))],
                                     "caxact bigint, customer_id bigint, cachkamt decimal(18,2)")
    plan = _check(ledger.allocate_fifo(receipts, tables.invoices))
    assert "hashpartitioning(customer_id" in plan
    assert "EqualTo(ohstatus,IN)" in plan and "GreaterThan(ohopnamt_gl,0.00)" in plan
