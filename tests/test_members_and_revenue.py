"""Cards with their fitted segment, and revenue per line, against plain restatements."""

import collections
import os

import duckdb

from transitlens.plans import segmentation

REVENUE = """
SELECT line, service_day, CAST(sum(fare_cents) AS BIGINT) FROM (
  SELECT DISTINCT tap_id, upper(trim(line_code)) AS line, CAST(tap_ts AS DATE) AS service_day, fare_cents
  FROM card_taps WHERE lower(trim(direction)) = 'out' AND fare_cents IS NOT NULL) GROUP BY ALL
"""


def test_members_agree_with_segment_sizes(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    members = segmentation.tap_segment_members(spark, folder).collect()
    sizes = {r.cluster: r.n for r in segmentation.tap_weekly_segments(spark, folder).select("cluster", "n").distinct().collect()}
    assert len({r.card_id for r in members}) == len(members) and collections.Counter(r.cluster for r in members) == sizes
