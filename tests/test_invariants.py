"""Invariants: CSV round trip of tricky text, repartitioning does not change
results, and a segmented run equals running each segment alone."""

import csv
import os

from pyspark.sql import functions as F

from servicelens.operators import experiments as X
from servicelens.operators import rollups as R
from servicelens.sources.tables import EXPORT_COLUMNS, read_export_csv, read_table


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up export rows with quotes, commas, newlines and blanks in the text.
    texts = ['Plain text', 'Comma, inside', 'Quote "here"', 'Line one\nline two', '', None]
    path = tmp_path / "export.csv"
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(list(EXPORT_COLUMNS) + ["export_ts"])
        for i, t in enumerate(texts):
            row = {c: "" for c in EXPORT_COLUMNS}
            row["ticket_id"] = f"TKT-{i:09d}"
            row["ticket_description"] = t if t is not None else ""
            w.writerow([row[c] for c in EXPORT_COLUMNS] + ["2024-01-08 00:00:00"])
    got = {r.ticket_id: r.ticket_description for r in read_export_csv(spark, str(path)).collect()}
    assert got["TKT-000000001"] == "Comma, inside"
    assert got["TKT-000000002"] == 'Quote "here"'
    assert got["TKT-000000003"] == "Line one\nline two"
    assert len(got) == len(texts)


def test_rollup_survives_repartitioning(spark, sf_dir):
    t = read_table(spark, sf_dir, "helpdesk_tickets")
    a = R.daily_metrics(t).orderBy("created_date").collect()
    b = R.daily_metrics(t.repartition(13, F.col("customer_id"))).orderBy("created_date").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for k in x.asDict():
            if isinstance(x[k], float):
                assert abs(x[k] - y[k]) <= 1e-9 * max(1.0, abs(x[k]))
            else:
                assert x[k] == y[k]


def test_segmented_equals_each_segment(spark, sf_dir):
    ab = read_table(spark, sf_dir, "ab_results")
    together = {r.experiment_id: r for r in X.ab_ttest(ab).collect()}
    for exp in together:
        alone = X.ab_ttest(ab.filter(F.col("experiment_id") == exp)).collect()
        assert len(alone) == 1
        assert abs(alone[0].t_stat - together[exp].t_stat) < 1e-9
        assert alone[0].n_control == together[exp].n_control


def test_single_pass_and_distributed_quantiles_agree(spark, sf_dir):
    from servicelens.functions.ranks import quantiles
    t = read_table(spark, sf_dir, "helpdesk_tickets")
    probs = [0.05, 0.25, 0.5, 0.75, 0.99]
    found = {r.channel: r.q for r in quantiles(t, "resolution_minutes", probs, ["channel"]).collect()}
    one_pass = t.groupBy("channel").agg(F.percentile("resolution_minutes", probs).alias("q")).where("q is not null")
    expected = {r.channel: r.q for r in one_pass.collect()}
    assert found.keys() == expected.keys()
    for k in found:
        assert all(abs(x - y) <= 1e-9 * max(1.0, abs(x)) for x, y in zip(found[k], expected[k]))
    assert [r.q for r in quantiles(t.limit(0), "resolution_minutes", probs).collect()] == [None]
