"""Jobs on the market around the sites, against SQL, worked examples and brute force."""

from __future__ import annotations

import random
import unicodedata
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from siterank.operators.coverage import missing_requests
from siterank.operators.matching import same_business_groups
from siterank.plans import market
from siterank.plans import market_sql as MS
from siterank.plans.scoring import scored_sites
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("job,sql,digits", [
    (market.missing_probe_requests, MS.MISSING_PROBE_REQUESTS_SQL, 9),
    (market.site_review_growth, MS.SITE_REVIEW_GROWTH_SQL, 9),
    (market.unserved_category_sites, MS.UNSERVED_CATEGORY_SITES_SQL, 4),
], ids=["requests", "growth", "unserved"])
def test_jobs_equal_their_sql(spark, sf01, odd, job, sql, digits):
    for folder in (sf01, odd):
        assert assert_same_rows(job(spark, folder), duck(folder), sql, digits) > 0


def test_requests_fill_the_gaps_between_responses(spark):
    at = datetime(2026, 5, 1)
    body = lambda total: f'{{"businesses": [], "total": {total}}}'
    rows = [(1, 1, at, 51, 50, 200, body(120)), (2, 2, at, 0, 50, 429, body(9)), (3, 3, at, 0, 50, 200, body(50)), (4, 4, at, 0, 50, 200, body('"7"')),
            (5, 5, at, 0, 60, 200, body(300)), (6, 5, at, 30, 20, 200, body(70)), (7, 6, at, 0, 50, 200, body(0)), (8, 7, at, -5, 10, 200, body(8))]
    responses = spark.createDataFrame(rows, "response_id long, cluster_id int, requested_at timestamp, request_offset int, request_limit int, status int, body string")
    sites = spark.createDataFrame([(i, 1.0, 2.0) for i in range(1, 9)], "cluster_id int, lat double, long double")
    got = sorted((r.cluster_id, r.request_offset, r.request_limit) for r in missing_requests(sites, responses).collect())
    assert got == [(1, 0, 50), (1, 50, 1), (1, 101, 19), (2, 0, 50), (4, 0, 50), (5, 60, 10), (7, 5, 3), (8, 0, 50)]


def test_scores_by_postcode_add_up(spark, sf01):
    got = market.site_scores_by_postcode(spark, sf01).toPandas()
    scored = scored_sites(spark, sf01, None).toPandas()
    for strategy, sites in scored.groupby("strategy"):
        own = got[got.strategy == strategy]
        assert own.sites.sum() == len(sites) and own.max_score.max() == pytest.approx(sites.score.max())
        assert sites.set_index("rank").cluster_id[1] in set(own.best_cluster_id)
        assert (own.avg_score * own.sites)[own.avg_score.notna()].sum() == pytest.approx(sites.score.sum())
    assert got.postcode.nunique() > 10 and not got.duplicated(["postcode", "strategy"]).any()
