"""The channel mix on a few made-up requests, and its law on whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicspark.plans.channels import channel_mix, run_channel_mix


def test_mix_of_made_up_requests(spark):
    rows = [
        ("1", "BRONX", "A", "PHONE"), ("1", " bronx", "A", "PHONE"), ("2", "Bronx", "A", None), ("3", "QUEENS", "A", "PHONE"),
        ("4", "QUEENS", None, "PHONE"), (None, "QUEENS", "A", "PHONE"), ("5", None, "A", "PHONE"),
    ]
    raw = spark.createDataFrame(rows, "unique_key string, borough string, agency string, open_data_channel_type string")
    assert {tuple(r) for r in channel_mix(raw).collect()} == {
        ("Bronx", "A", "PHONE", 1, 0.5, 2 / 3), ("Bronx", "A", None, 1, 0.5, 1 / 3),
        ("Queens", "A", "PHONE", 1, 1.0, 2 / 3), ("Queens", None, "PHONE", 1, 1.0, 1.0),
    }


def test_shares_add_up(spark, odd_dir):
    sums = run_channel_mix(spark, odd_dir).groupBy("borough", "agency").agg(F.sum("share").alias("total"))
    assert sums.count() > 0 and sums.where("abs(total - 1) > 1e-9").isEmpty()
