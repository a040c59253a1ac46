"""Bank replies to card debit requests: admission, parsing, verdicts, reconciliation.

A reply lists only the failed or zero lines of a request; a request line missing from
it is paid.  Each reply is one row until its lines are needed, so parsing is a
per-row array computation with no shuffle, and one bad line voids only its own file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysettle.functions.money import as_day
from paysettle.functions.text import decode_ascii, path_folder, path_name, split_lines

# Return codes of reply verdicts; other verdicts have no code.
REPLY_CODES = {"ok": 0, "wrong_name": -11, "unreadable": -13, "processed": -14}


def _code(verdict: Column) -> Column:
    expr = F.lit(None)
    for name, code in REPLY_CODES.items():
        expr = F.when(verdict == name, F.lit(code)).otherwise(expr)
    return expr.cast("int")
# The footer tag the reader expects between the second and third ':' when there is one.
FOOTER_TAG = "control group"


def admit_response_files(landed: DataFrame, requests: DataFrame, products: DataFrame) -> DataFrame:
    """Landed files directly inside a product's reply folder, matched to request and product.

    Verdicts in order: ``unknown_request`` (no request has this exact reply name),
    ``processed`` (code -14), ``unknown_product`` (no product has the name's second
    character as card type), else ``admitted``.  The product table is a few rows.
    """
    folders = F.broadcast(products.select(F.concat(F.lit("file:"), F.col("fipath")).alias("_folder")).distinct())
    files = (landed.withColumn("_folder", path_folder(F.col("path")))
             .join(folders, "_folder", "left_semi")
             .withColumn("finame", path_name(F.col("path"))))
    return match_replies(files, requests, products).select("path", "finame", "file_id", "pm_id", "verdict", "code",
                                                           "content", "modification_time")


def match_replies(files: DataFrame, requests: DataFrame, products: DataFrame) -> DataFrame:
    """``files`` with the request and product of each reply name ``finame``, and the verdict of its admission."""
    reqs = requests.select(F.col("finame").alias("_req_name"), "file_id", F.col("processed").alias("_processed"))
    by_type = F.broadcast(products.select(F.col("card_type").alias("_type"), "pm_id"))
    matched = (files.join(reqs, files["finame"] == reqs["_req_name"], "left")
               .join(by_type, F.substring(files["finame"], 2, 1) == by_type["_type"], "left"))
    verdict = (F.when(F.col("_req_name").isNull(), "unknown_request")
               .when(F.col("_processed") == "X", "processed")
               .when(F.col("pm_id").isNull(), "unknown_product")
               .otherwise("admitted"))
    return matched.select(*files.columns, "file_id", "pm_id", verdict.alias("verdict"), _code(verdict).alias("code"))


ADMIT_RESPONSE_FILES_SQL = """
WITH files AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS finame FROM landed_files
  WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) IN (SELECT 'file:' || fipath FROM card_products))
SELECT f.path, f.finame, r.file_id, p.pm_id,
       CASE WHEN r.file_id IS NULL THEN 'unknown_request' WHEN r.processed = 'X' THEN 'processed'
            WHEN p.pm_id IS NULL THEN 'unknown_product' ELSE 'admitted' END AS verdict,
       CASE WHEN r.file_id IS NOT NULL AND r.processed = 'X' THEN -14 END AS code
FROM files f
LEFT JOIN card_requests r ON r.finame = f.finame
LEFT JOIN card_products p ON p.card_type = substr(f.finame, 2, 1)
"""


def _before(text: Column, sep: str) -> Column:
    """Text before the first ``sep``; NULL when ``sep`` is absent."""
    pos = F.instr(text, sep)
    return F.when(pos > 0, F.substring(text, F.lit(1), pos - 1))


def _between_first(text: Column, left: str, right: str) -> Column:
    """Text between the first ``left`` and the first ``right`` after it; NULL without both."""
    lpos = F.instr(text, left)
    rest = F.substring(text, lpos + 1, F.length(text))
    rpos = F.instr(rest, right)
    return F.when((lpos > 0) & (rpos > 0), F.substring(rest, F.lit(1), rpos - 1))


def _is_integer(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^-?[0-9]{1,18}\z"), F.lit(False))


def parse_reply_files(admitted: DataFrame) -> DataFrame:
    """One row per admitted reply: its lines split into header, details and footer.

    Line 1 is the header ``name:count;``; the next ``count`` lines are details and the
    line after them is the footer.  Later lines are ignored.
    """
    lines = split_lines(decode_ascii(F.col("content")))
    # A header may declare more lines than the file has, or than an array can hold.
    following = F.greatest(F.lit(0), F.least(F.col("declared"), F.col("_n"))).cast("int")
    return (admitted.filter(F.col("verdict") == "admitted")
            .select("file_id", "finame", "path", F.col("content").isNull().alias("unreadable"), lines.alias("_lines"))
            .withColumn("_n", F.size("_lines"))
            .withColumn("header", F.when(F.col("_n") >= 1, F.element_at("_lines", 1)))
            .withColumn("_declared_text", _between_first(F.col("header"), ":", ";"))
            .withColumn("declared", F.when(_is_integer(F.col("_declared_text")),
                                           F.col("_declared_text").cast("bigint")))
            .drop("_declared_text")
            .withColumn("declared_ok", F.col("header").isNotNull() & F.col("declared").isNotNull())
            .withColumn("details", F.when(F.col("declared_ok") & (F.col("declared") > 0),
                                          F.slice("_lines", F.lit(2), following))
                        .otherwise(F.array().cast("array<string>")))
            .withColumn("footer", F.when(F.col("declared_ok") & (F.col("declared") >= 0)
                                         & (F.col("_n") >= F.col("declared") + 2),
                                         F.element_at("_lines", following + 2)))
            .drop("_lines"))


def read_response_files(parsed: DataFrame) -> DataFrame:
    """One row per detail line read: line_num, cardnum, amount (minor units), err_id.

    Fields are split at ':'; the amount is NULL when empty, the error is the text after
    the third ':' up to the first ';' (NULL without ';').  ``bad_number`` marks a line
    number or a non-empty amount that is not an integer.  Each step is its own
    projection, so every field is cut once.
    """
    exploded = parsed.select("file_id", F.posexplode("details").alias("_pos", "_line"))
    parts = exploded.select("file_id", "_pos", F.split(F.col("_line"), ":", -1).alias("_parts"))
    n = F.size("_parts")
    fields = parts.select(
        "file_id", "_pos", F.element_at("_parts", 1).alias("_line_text"),
        F.when(n >= 2, F.element_at("_parts", 2)).alias("cardnum"),
        F.when(n >= 3, F.element_at("_parts", 3)).alias("_amount_text"),
        F.when(n >= 4, F.array_join(F.slice("_parts", F.lit(4), F.size("_parts")), ":")).alias("_after"))
    checked = fields.select(
        "file_id", "_pos", "cardnum", "_line_text", "_amount_text", "_after",
        _is_integer(F.col("_line_text")).alias("_line_ok"), _is_integer(F.col("_amount_text")).alias("_amount_ok"),
        F.instr(F.col("_after"), ";").alias("_semi"))
    amount_bad = F.col("_amount_text").isNotNull() & (F.col("_amount_text") != "") & ~F.col("_amount_ok")
    return checked.select(
        "file_id", (F.col("_pos") + 1).cast("bigint").alias("detail_no"),
        F.when(F.col("_line_ok"), F.col("_line_text").cast("bigint")).alias("line_num"),
        "cardnum",
        F.when(F.col("_amount_ok"), F.col("_amount_text").cast("bigint")).alias("amount"),
        F.when(F.col("_semi") > 0, F.substring(F.col("_after"), F.lit(1), F.col("_semi") - 1)).alias("err_id"),
        (~F.col("_line_ok") | amount_bad).alias("bad_number"))


def winning_details(details: DataFrame) -> DataFrame:
    """Among reply details with equal line number the last one read wins."""
    return (details.filter(F.col("line_num").isNotNull())
            .groupBy("file_id", "line_num")
            .agg(F.max_by(F.struct("amount", "err_id", "cardnum"), F.col("detail_no")).alias("_w"))
            .select("file_id", "line_num", "_w.amount", "_w.err_id", "_w.cardnum"))


def validate_response_files(parsed: DataFrame, details: DataFrame, request_lines: DataFrame) -> DataFrame:
    """One verdict per admitted reply; the first failed check in reading order wins.

    Checks: file readable, header present, declared count an integer, header name equal to the lower
    case reply name, each detail present and numeric, footer present, footer name,
    footer tag when a third ':' exists, and no positive reply amount that differs from
    its request line.  A name test passes for a line without ':'.  ``total_mismatch``
    (footer total against the detail sum) is only a warning.
    """
    per_file = details.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_read"),
        F.bool_or("bad_number").alias("_bad"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("_sum"))
    win = winning_details(details).filter(F.col("amount") > 0)
    wanted = request_lines.join(parsed.select("file_id"), "file_id", "left_semi") \
        .select("file_id", "line_num", F.col("amount").alias("_req_amount")).dropDuplicates(["file_id", "line_num"])
    mismatch = (win.join(wanted, ["file_id", "line_num"])
                .filter(F.col("amount") != F.col("_req_amount"))
                .select("file_id").distinct().withColumn("_mismatch", F.lit(True)))
    f = (parsed.select("file_id", "finame", "unreadable", "header", "declared", "footer",
                       F.split(F.col("footer"), ":", -1).alias("_foot_parts"))
         .join(per_file, "file_id", "left").join(mismatch, "file_id", "left"))
    expected = F.lower(F.col("finame"))
    head_name = _before(F.col("header"), ":")
    foot_name = _before(F.col("footer"), ":")
    foot_parts = F.col("_foot_parts")
    tag = F.when(F.size(foot_parts) >= 4, F.element_at(foot_parts, 3))
    read = F.coalesce(F.col("_read"), F.lit(0))
    verdict = (F.when(F.col("unreadable"), "unreadable")
               .when(F.col("header").isNull(), "missing_lines")
               .when(F.col("declared").isNull(), "bad_number")
               .when(head_name.isNotNull() & (head_name != expected), "wrong_name")
               .when(F.coalesce(F.col("_bad"), F.lit(False)), "bad_number")
               .when(read < F.col("declared"), "missing_lines")
               .when(F.col("footer").isNull(), "missing_lines")
               .when(foot_name.isNotNull() & (foot_name != expected), "wrong_name")
               .when(tag.isNotNull() & (tag != FOOTER_TAG), "tag_failure")
               .when(F.coalesce(F.col("_mismatch"), F.lit(False)), "amount_mismatch")
               .otherwise("ok"))
    footer_total_text = F.when(F.size(foot_parts) >= 2, F.element_at(foot_parts, 2))
    footer_total = F.when(_is_integer(footer_total_text), footer_total_text.cast("bigint"))
    total_mismatch = F.coalesce(footer_total != F.coalesce(F.col("_sum"), F.lit(0)), F.lit(True))
    return f.select("file_id", verdict.alias("verdict"),
                    _code(verdict).alias("code"),
                    F.when(F.col("footer").isNull(), F.lit(False)).otherwise(total_mismatch).alias("total_mismatch"),
                    "declared", footer_total.alias("footer_total"))


def first_sound_deliveries(verdicts: DataFrame) -> DataFrame:
    """``verdicts`` of deliveries (delivery_id, received, file_id, verdict, code) in the order they came.

    The first sound delivery of a request keeps its ``ok``; all later ones for that request
    are ``processed``.  The first is one grouped minimum, so many deliveries need no loop.
    """
    order = F.struct("received", "delivery_id")
    first = (verdicts.filter("verdict = 'ok'").groupBy("file_id").agg(F.min(order).alias("_first")))
    late = F.coalesce(order > F.col("_first"), F.lit(False))
    verdict = F.when(late, "processed").otherwise(F.col("verdict"))
    return (verdicts.join(first, "file_id", "left").withColumn("code", F.when(late, _code(verdict)).otherwise(F.col("code")))
            .withColumn("verdict", verdict).drop("_first"))


def reply_texts(parsed: DataFrame) -> DataFrame:
    """(file_id, part, line_num, reply_text): a reply's header, its footer and the last line for each debit."""
    line = F.explode(F.transform("details", lambda text, i: F.struct(i.alias("place"), text.alias("text")))).alias("line")
    number = F.substring_index("line.text", ":", 1)
    details = (parsed.select("file_id", line).filter(_is_integer(number)).select("file_id", number.cast("bigint").alias("line_num"), "line")
               .groupBy("file_id", "line_num").agg(F.max("line").alias("line"))
               .select("file_id", F.lit("debit").alias("part"), "line_num", F.col("line.text").alias("reply_text")))
    ends = parsed.select("file_id", F.inline(F.array(*[
        F.struct(F.lit(part).alias("part"), F.lit(None).cast("bigint").alias("line_num"), F.col(part).alias("reply_text"))
        for part in ("header", "footer")])))
    return details.union(ends)


def reconcile_response(request_lines: DataFrame, winners: DataFrame, ok_files: DataFrame) -> DataFrame:
    """Paid or declined for every request line of a valid reply.

    No reply line: paid in full, error unchanged.  Reply amount zero, negative or NULL:
    paid, error from the reply.  Positive reply amount: declined, nothing paid.  Reply
    lines matching no request line are ignored; each line is decided on its own key.
    """
    # Adaptive execution broadcasts the valid files when they are few, else shuffles.
    lines = (request_lines.join(ok_files.select("file_id"), "file_id", "left_semi")
             .dropDuplicates(["file_id", "line_num"]))
    reply = winners.select("file_id", "line_num", F.col("amount").alias("_reply_amount"),
                           F.col("err_id").alias("_reply_err"), F.lit(True).alias("_listed"))
    j = lines.join(reply, ["file_id", "line_num"], "left")
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    declined = listed & F.coalesce(F.col("_reply_amount") > 0, F.lit(False))
    return j.select(
        "file_id", "line_num", "customer_id", "cardnum", "amount",
        F.when(declined, "declined").otherwise("paid").alias("outcome"),
        F.when(declined, F.lit(0)).otherwise(F.col("amount")).cast("bigint").alias("amount_paid"),
        F.when(listed, F.col("_reply_err")).otherwise(F.col("err_id")).alias("err_id"),
        F.lit("X").alias("status"), "entdate")


def close_response_files(requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Settled headers with the reply's declared count and footer total, processed 'X'."""
    ok = verdicts.filter(F.col("verdict") == "ok").select("file_id", "declared", "footer_total")
    return (requests.join(ok, "file_id")
            .select("file_id", "finame", F.col("declared").cast("bigint").alias("ficount"),
                    F.coalesce(F.col("footer_total"), F.lit(0)).cast("bigint").alias("fiamount"),
                    F.lit("X").alias("processed")))


def pending_replies(requests: DataFrame, landed: DataFrame, products: DataFrame, as_of: str) -> DataFrame:
    """Request files not settled whose reply has not landed in a reply folder yet.

    A reply counts when a file with the exact reply name lies directly inside any
    product's reply folder, whatever its content; ``days_waiting`` counts from the
    request day to the run day.
    """
    folders = F.broadcast(products.select(F.concat(F.lit("file:"), F.col("fipath")).alias("_folder")).distinct())
    names = (landed.select(path_folder(F.col("path")).alias("_folder"), path_name(F.col("path")).alias("finame"))
             .join(folders, "_folder", "left_semi").select("finame").distinct())
    open_requests = requests.filter(F.col("processed").isNull())
    return (open_requests.join(names, "finame", "left_anti")
            .select("file_id", "pm_id", "fbname", "finame", "entdate",
                    F.datediff(as_day(as_of), F.col("entdate")).cast("bigint").alias("days_waiting"),
                    "fbcount", "fbamount"))


PENDING_REPLIES_SQL = """
SELECT r.file_id, r.pm_id, r.fbname, r.finame, r.entdate,
       CAST(DATE '2027-01-04' - r.entdate AS BIGINT) AS days_waiting, r.fbcount, r.fbamount
FROM card_requests r
WHERE r.processed IS NULL
  AND r.finame NOT IN (
    SELECT regexp_extract(path, '([^/]*)$', 1) FROM landed_files
    WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) IN (SELECT 'file:' || fipath FROM card_products))
"""
