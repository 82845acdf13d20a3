"""History merges that a stop interrupted are completed by the next one."""

from __future__ import annotations

import glob
import os

from conftest import landing
from frames import sorted_rows
from landing_rows import bar, info, landings, request
from pyspark.sql import functions as F

from tickerlake.operators import history as hist
from tickerlake.plans import history
from tickerlake.sources.landings import Landings


def _halves(candidates):
    middle = candidates.agg(F.percentile_approx(F.unix_timestamp(hist.ARRIVAL), 0.6)).first()[0]
    return [candidates.where(when) for when in (F.unix_timestamp(hist.ARRIVAL) <= middle, F.unix_timestamp(hist.ARRIVAL) > middle)]


def _files(root, table=history.HISTORY_TABLE):
    return {file: os.stat(file).st_mtime_ns for file in glob.glob(f"{root}/{table}/*/*/*.parquet")}


def test_a_part_lost_between_staging_and_writing_is_restored(spark, warehouse):
    landed = Landings.read(spark, landing("sf0.001"))
    early, late = _halves(hist.history_candidates(landed))
    whole, stopped = f"{warehouse}/whole", f"{warehouse}/stopped"
    history.merge_into_history(spark, whole, early)
    merged = history.merged_parts(spark, whole, late, [tuple(row) for row in history.with_parts(late).select(*history.PARTS).distinct().collect()])
    lost = merged.where(~F.col(history.KNOWN)).select(*history.PARTS).first()
    left = history.read_history(spark, whole).where((F.col(history.BUCKET) != lost[0]) | (F.col(history.YEAR) != lost[1]))
    history.write_parts(left, stopped, history.HISTORY_TABLE)
    history.stage_merge(spark, stopped, merged)
    history.merge_into_history(spark, stopped, late)  # the replay
    assert sorted_rows(hist.history_view(history.read_history(spark, stopped))) == sorted_rows(hist.history_view(hist.consolidate(landed)))


def test_merges_leave_no_copies_and_rewrite_only_changed_parts(spark, warehouse):
    landed = Landings.read(spark, landing("sf0.001"))
    candidates = hist.history_candidates(landed)
    history.merge_into_history(spark, warehouse, candidates)
    before = _files(warehouse)
    assert history.merge_into_history(spark, warehouse, candidates) and _files(warehouse) == before  # nothing new
    ticker = candidates.select("Ticker").first()[0]
    newer = candidates.where((F.col("Ticker") == ticker) & (F.year("Date") == 2026)).withColumn(hist.ARRIVAL, F.lit("2027-01-01").cast("timestamp"))
    touched = history.merge_into_history(spark, warehouse, newer)
    assert list(touched.values()) == [2026]
    changed = f"{history.BUCKET}={list(touched)[0]}/{history.YEAR}=2026/"
    kept = {file: when for file, when in before.items() if changed not in file}
    after = _files(warehouse)
    assert len(kept) < len(before) and kept == {file: when for file, when in after.items() if changed not in file}
    assert glob.glob(f"{warehouse}/{history.HISTORY_TABLE}_merges/*") == []


def test_indicators_are_rewritten_from_the_first_change_on(spark, warehouse):
    early, late = _halves(hist.history_candidates(Landings.read(spark, landing("sf0.001"))))
    history.refresh_indicators(spark, warehouse, history.merge_into_history(spark, warehouse, early))
    before = _files(warehouse, history.INDICATOR_HISTORY_TABLE)
    history.refresh_indicators(spark, warehouse, history.merge_into_history(spark, warehouse, late.where(F.year("Date") == 2026)))
    after = _files(warehouse, history.INDICATOR_HISTORY_TABLE)
    assert {f: t for f, t in before.items() if "=2025/" in f} == {f: t for f, t in after.items() if "=2025/" in f} != {}
    assert sorted_rows(history.read_indicator_history(spark, warehouse)) == sorted_rows(hist.indicator_history(history.read_history(spark, warehouse)))


def test_first_merge_works_candidates_out_once(spark, warehouse):
    seen = spark.sparkContext.accumulator(0)
    source = landings(spark, [bar("AAA", day, 1.0, 1) for day in (1, 2)], [info("AAA", 1, {})], [request(1, "AAA", 1)])
    found = history.hist.history_candidates(source).coalesce(1)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    touched = history.merge_into_history(spark, warehouse, found.mapInPandas(counted, found.schema))
    assert list(touched.values()) == [2026] and history.read_history(spark, warehouse).count() == 2
    assert seen.value == 2
