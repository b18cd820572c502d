"""Marts that are refreshed with new messages equal those built over the enlarged tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from citypulse.feeds import FEEDS
from citypulse.operators import  traffic
from citypulse.operators.messages import decode_payloads
from citypulse.plans.pipelines import MART_BUILDERS, build_gold_marts
from citypulse.plans.refresh import TABLES, GoldMarts, refresh_gold_marts
from citypulse.sinks.catalog import table_location
from citypulse.sources.tables import read_table


def enlarged(spark, tables_dir):
    """Each feed table with its topic's messages behind it."""
    messages = read_table(spark, tables_dir, "feed_messages")
    return {t: read_table(spark, tables_dir, t).unionByName(
        decode_payloads(messages.where(F.col("topic") == FEEDS[t].topic), FEEDS[t].schema)) for t in TABLES}


def test_results_that_no_message_can_change_stay_where_they_are(spark, small_dir):
    root = tempfile.mkdtemp(prefix="citypulse-test-")
    build_gold_marts(spark, small_dir, "refresh_part_test", f"{root}/gold")
    marts = GoldMarts(spark, f"{root}/gold", {t: read_table(spark, small_dir, t) for t in TABLES}, "refresh_part_test")
    before = {m: table_location(spark, "refresh_part_test", m) for m in MART_BUILDERS}
    marts.apply(read_table(spark, small_dir, "feed_messages").where(F.col("topic") == FEEDS["traffic"].topic), 0)
    moved = [m for m in MART_BUILDERS if table_location(spark, "refresh_part_test", m) != before[m]]
    assert moved == ["traffic_density_hourly"]
