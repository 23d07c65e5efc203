"""Tests for streaming correctness with out-of-order input and mid-batch failures."""

import os
import shutil
from dataclasses import replace

import pytest
from shelfcast.session import derive_session
from shelfcast.sources.tables import read_table
from tests.helpers import day, stop


def test_derived_session_inherits_parent_config_without_modifying_it(spark, configure):
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    configure("spark.sql.shuffle.partitions", 5)
    # A second builder call adds settings to the session even if they cannot be changed at runtime.
    spark.builder.config("spark.executor.memory", "3g").getOrCreate()
    derived = derive_session(
        spark, {"spark.sql.shuffle.partitions": "9", parallelism_key: "2"}
    )
    assert (
        derived.conf.get("spark.sql.shuffle.partitions"),
        derived.conf.get(parallelism_key),
    ) == ("5", "2")
    assert spark.conf.get(parallelism_key, None) is None
