"""Physical plans keep the work in the JVM, push filters into scans and avoid cartesian products."""

from __future__ import annotations

from siterank.plans import feeds, scoring, zoning


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_has_no_python_and_no_cartesian(spark, sf001):
    plan = _plan(scoring.scored_sites(spark, sf001))
    assert "Python" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_zone_filter_reaches_the_scan(spark, sf001):
    plan = _plan(zoning.drop_unzoned(spark, sf001))
    assert "PushedFilters: [IsNotNull(ZONE_CMPLT), Not(EqualTo(ZONE_CMPLT,))]" in plan


def test_listing_plan_reads_only_needed_columns(spark, sf001):
    plan = _plan(feeds.listings(spark, sf001))
    assert "requested_at" not in plan and "fetched_at" not in plan
