"""Linked vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from civicspark.llm.vector_links import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def test_no_vectors_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], ""), (1, [1.0, 0.0], ""), (None, [0.0, 1.0], "")], SCHEMA)
    found = sorted(near_duplicate_vectors(spark, frame).collect(), key=str)
    assert [tuple(r) for r in found] == [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, False)]
    assert near_duplicate_vectors(spark, frame.where("false")).collect() == []
    assert near_duplicate_vectors(spark, spark.createDataFrame([(1, None, "")], SCHEMA)).count() == 1
