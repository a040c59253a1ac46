"""Payment settlement and reconciliation on Spark.

The package turns cash statements and card debit replies into ledger changes:
statement files are loaded and quarantined, duplicate files are flagged, payers are
identified by account code or phone number, card debit requests are built for the bank,
the bank's replies are reconciled, receipts are allocated oldest invoice first and the
rest is booked as an advance.  Every step is a DataFrame-in, DataFrame-out function;
the jobs in ``paysettle.plans`` compose them and write their outputs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
