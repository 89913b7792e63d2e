"""Keyed upsert of billing lines, on made-up deliveries of one feed."""

import tempfile

from pyspark.sql import functions as F

from feedcheck.operators import keys

COLS = "client string, file_type string, invoice_id string, item_no string, path string, line_no long, " \
       "amount string, status string, customer_code string, queue_id long"


def delivery(spark, path, queue_id, rows):
    data = [("C", "BILLING", inv, item, path, n, amt, "N", "0001", queue_id) for n, (inv, item, amt) in enumerate(rows, 2)]
    return spark.createDataFrame(data, COLS)


def state(df):
    return {(r.invoice_id, r.item_no): (r.path, r.amount) for r in df.collect()}


def test_latest_delivery_wins_and_reruns_change_nothing(spark):
    base = tempfile.mkdtemp(prefix="merge-")
    target = f"{base}/target"
    a = delivery(spark, "a.csv", 10, [("1", "1", "1,00"), ("2", "1", "2,00")])
    b = delivery(spark, "b.csv", 20, [("1", "1", "9,99"), ("3", "1", "3,00")])
    keys.upsert(spark, a, target, f"{base}/s1")
    out = keys.upsert(spark, b, target, f"{base}/s2")
    want = {("1", "1"): ("b.csv", "9,99"), ("2", "1"): ("a.csv", "2,00"), ("3", "1"): ("b.csv", "3,00")}
    assert state(out) == want
    # An older delivery merged again does not override the newer one, and a rerun is a no-op.
    assert state(keys.upsert(spark, a, target, f"{base}/s3")) == want
    again = keys.upsert(spark, b, target, f"{base}/s4")
    assert state(again) == want and again.count() == 3


def test_same_key_twice_in_one_file_keeps_the_last_line(spark):
    rows = delivery(spark, "a.csv", 10, [("1", "1", "1,00"), ("1", "1", "5,00")])
    files = spark.createDataFrame([("a.csv", "C", "BILLING", 10)], "path string, client string, file_type string, queue_id long")
    billing = rows.drop("client", "file_type", "queue_id")
    src = keys.merge_source(billing, files).collect()
    assert len(src) == 1 and src[0].amount == "5,00" and src[0].line_no == 3


def test_client_names_made_of_digits_stay_text(spark):
    base = tempfile.mkdtemp(prefix="merge-")
    rows = delivery(spark, "a.csv", 10, [("1", "1", "1,00"), ("2", "1", "2,00")]).withColumn("client", F.lit("007"))
    for n in range(3):
        out = keys.upsert(spark, rows, f"{base}/target", f"{base}/s{n}")
    assert [(r.client, r.invoice_id) for r in out.orderBy("invoice_id").collect()] == [("007", "1"), ("007", "2")]
