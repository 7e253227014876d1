"""The table of current tickets is the same however its versions are split into batches."""

import os

import pytest
from pyspark.sql import functions as F

from servicelens.plans import journeys
from servicelens.sources.tables import read_table
from servicelens.sources.versions import CURRENT_TICKETS_SQL, merge_versions
from tests.oracle import compare, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batches_lead_to_the_same_table(spark, data_root, tmp_path, folder):
    base = os.path.join(data_root, folder)
    if not os.path.exists(os.path.join(base, "helpdesk_tickets.parquet")):
        pytest.skip("no such tables")
    rows, path = read_table(spark, base, "helpdesk_tickets"), f"{tmp_path}/tickets"
    part = F.pmod(F.xxhash64("ticket_id", "updated_at", "status"), F.lit(3))
    # The second batch comes twice.
    for k in (2, 0, 0, 1):
        merged = merge_versions(rows.where(part == k), path, "ticket_id", journeys.TICKET_FACTS)
    assert set(merged.columns) == set(rows.columns)
    assert compare(merged, duck(base), CURRENT_TICKETS_SQL, ["ticket_id"])


def test_a_stopped_merge_leaves_the_table(spark, tmp_path):
    path = f"{tmp_path}/t"
    version = lambda k, at, name: spark.createDataFrame([(k, at, name)], "k long, at int, name string")
    merge_versions(version(1, 5, "new"), path, "k", ["at"])
    merge_versions(version(1, 3, "late"), path, "k", ["at"])
    # A merge that was stopped has begun to replace the older copy and has not marked it as finished.
    os.remove(f"{path}/copy1/_SUCCESS")
    found = merge_versions(version(1, None, "undated").union(version(2, 1, "other")), path, "k", ["at"])
    assert sorted(map(tuple, found.collect())) == [(1, 5, "new"), (2, 1, "other")]
    assert merge_versions(found.limit(0), path, "k", ["at"]).count() == 2
