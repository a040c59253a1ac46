"""Edge rules of line splitting, debit thresholds and reply headers, on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysettle.functions.text import char_at, cp866_lines, field, split_lines
from paysettle.operators import ledger, requests, responses


def test_a_blank_last_line_is_a_line(spark):
    df = spark.createDataFrame([("a\n\n",), ("a\r\n",), ("a",), ("",)], "t string")
    assert [r[0] for r in df.select(split_lines(F.col("t"))).collect()] == [["a", ""], ["a"], ["a"], []]


def test_lines_of_code_page_866_keep_every_character(spark):
    # Made up for the test: every byte but the line ends, between plain lines.
    every = bytes(b for b in range(256) if b not in b"\r\n")
    df = spark.createDataFrame([(bytearray(b"|  1|\r\n" + every + b"\n\n|  2|\n"),), (bytearray(b""),), (None,)], "c binary")
    assert [r[0] for r in df.select(cp866_lines(F.col("c"))).collect()] == [
        ["|  1|", every.decode("cp866"), "", "|  2|"], [], None]


def test_fields_past_the_end_of_a_line_are_blank(spark):
    df = spark.createDataFrame([("ПЛАТ",), ("",), (None,)], "t string")
    assert [tuple(r) for r in df.select(char_at(F.col("t"), 4), char_at(F.col("t"), 5), field(F.col("t"), 3, 6),
                                        field(F.col("t"), 6, 7)).collect()] == [
        ("Т", " ", "АТ  ", "  "), (" ", " ", "    ", "  "), (None,) * 4]


def test_a_threshold_is_not_rounded(spark):
    df = spark.createDataFrame([(1, "100.00"), (2, "100.01")], "customer_id long, a string").select(
        "customer_id", F.col("a").cast("decimal(18,2)").alias("amount"))
    assert [r.customer_id for r in requests.select_debits(df, "100.004").collect()] == [2]


def test_a_huge_declared_count_reads_the_footer_as_a_detail(spark):
    df = spark.createDataFrame([(1, "I", "p", bytearray(b"I:9999999999;\n1:c:5:1;\nI:5:;\n"), "admitted"),
                                (2, "I", "p", bytearray(b"I:1;\n1:c:5:1;\nI:5:;\n"), "admitted")],
                               "file_id long, finame string, path string, content binary, verdict string")
    rows = {r.file_id: r for r in responses.parse_reply_files(df).collect()}
    assert rows[1].details == ["1:c:5:1;", "I:5:;"] and rows[1].footer is None
    assert rows[2].details == ["1:c:5:1;"] and rows[2].footer == "I:5:;"
    details = responses.read_response_files(responses.parse_reply_files(df)).filter("file_id = 1").collect()
    assert [r.bad_number for r in details] == [False, True]


def test_a_receipt_of_nothing_names_the_invoice_it_falls_on(spark):
    invoices = spark.createDataFrame([(1, 7, "IN", 5, "10.00"), (2, 7, "IN", 5, "5.00")],
                                     "ohxact long, customer_id long, ohstatus string, ohinvtype int, a string") \
        .withColumn("ohopnamt_gl", F.col("a").cast("decimal(18,2)"))
    receipts = spark.createDataFrame([(1, 7, "0.00"), (2, 7, "4.00"), (3, 7, "0.00"), (4, 7, "11.00"), (5, 7, "0.00")],
                                     "caxact long, customer_id long, a string") \
        .withColumn("cachkamt", F.col("a").cast("decimal(18,2)"))
    rows = {(r.caxact, r.ohxact, str(r.allocated)) for r in ledger.allocate_fifo(receipts, invoices).collect()}
    assert rows == {(1, 1, "0.00"), (2, 1, "4.00"), (3, 1, "0.00"), (4, 1, "6.00"), (4, 2, "5.00")}
    paid = {r.caxact for r in ledger.allocate_fifo(receipts, invoices, keep_zero=False).collect()}
    assert paid == {2, 4}
