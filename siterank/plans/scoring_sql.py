"""Reference SQL of the scoring and report jobs, for DuckDB over the stored tables.

Built on the unified listing SQL; the category and strategy are the jobs' defaults.
"""

from siterank.plans.feeds_sql import UNIFIED_LISTINGS_SQL

# The default target category and strategy of the scoring jobs.
CATEGORY = "Mexican"
STRATEGY = "Low_Capital_Low_Risk"

# Per site with a matching listing: count, footfall, rating, price and all listings.
SITE_PROFILES_SQL = f"""
WITH listings AS (
    SELECT *, COALESCE(list_bool_or(list_transform(categories, lambda c: contains(c, '{CATEGORY}'))), false) AS m
    FROM ({UNIFIED_LISTINGS_SQL})
    WHERE cluster_id IS NOT NULL
)
SELECT cluster_id,
       count(*) FILTER (WHERE m) AS category_count,
       CAST(COALESCE(sum(review_count) FILTER (WHERE m), 0) AS BIGINT) AS total_footfall,
       avg(rating) FILTER (WHERE m) AS avg_rating,
       avg(price_category) FILTER (WHERE m) AS avg_price,
       count(*) AS business_density
FROM listings
GROUP BY cluster_id
HAVING count(*) FILTER (WHERE m) > 0
"""


def _norm(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN max({x}) OVER () = min({x}) OVER () THEN 0.0 "
            f"ELSE ({x} - min({x}) OVER ()) / (max({x}) OVER () - min({x}) OVER ()) END AS norm_{x}")


# The profiles with the four features min-max scaled.
MINMAX_FEATURES_SQL = f"""
SELECT *, {_norm('total_footfall')}, {_norm('avg_rating')}, {_norm('avg_price')}, {_norm('category_count')}
FROM ({SITE_PROFILES_SQL})
"""

# Strategy formulas over the scaled features.
STRATEGY_FORMULAS = {
    "Low_Capital_Low_Risk": "-3 * norm_category_count - 2 * norm_total_footfall - norm_avg_price + norm_avg_rating",
    "Low_Capital_High_Risk": "2 * norm_total_footfall - 2.5 * norm_avg_rating - 1.5 * norm_category_count - norm_avg_price",
    "High_Capital_High_Risk": "3 * norm_total_footfall + 2.5 * norm_avg_rating + 1.5 * norm_category_count + norm_avg_price",
    "High_Capital_Low_Risk": "2.5 * norm_total_footfall - 3 * norm_category_count + 1.5 * norm_avg_rating + 0.5 * norm_avg_price",
}


def score_sql(strategy: str) -> str:
    """SQL of one strategy's score for every profiled site."""
    return f"SELECT cluster_id, {STRATEGY_FORMULAS[strategy]} AS score FROM ({MINMAX_FEATURES_SQL})"


SCORE_LOW_CAPITAL_LOW_RISK_SQL = score_sql("Low_Capital_Low_Risk")
SCORE_LOW_CAPITAL_HIGH_RISK_SQL = score_sql("Low_Capital_High_Risk")
SCORE_HIGH_CAPITAL_HIGH_RISK_SQL = score_sql("High_Capital_High_Risk")
SCORE_HIGH_CAPITAL_LOW_RISK_SQL = score_sql("High_Capital_Low_Risk")

# All sites under all four strategies, ranked within each strategy.
SITE_STRATEGY_SCORING_SQL = "SELECT strategy, CAST(row_number() OVER (PARTITION BY strategy ORDER BY score DESC NULLS LAST, cluster_id) AS INTEGER) AS rank, * EXCLUDE (strategy) FROM (" + " UNION ALL ".join(
    f"SELECT '{name}' AS strategy, *, {formula} AS score FROM ({MINMAX_FEATURES_SQL})"
    for name, formula in STRATEGY_FORMULAS.items()
) + ")"

# The default strategy's sites in rank order.
RANKED_SITES_SQL = f"SELECT rank, cluster_id, score FROM ({SITE_STRATEGY_SCORING_SQL}) WHERE strategy = '{STRATEGY}'"

# The six best sites of the default strategy.
TOP_K_SITES_SQL = f"SELECT * FROM ({RANKED_SITES_SQL}) WHERE rank <= 6"

# Listings with a category containing the target text.
CATEGORY_FILTER_SUBSTRING_SQL = f"""
SELECT * FROM ({UNIFIED_LISTINGS_SQL})
WHERE COALESCE(list_bool_or(list_transform(categories, lambda c: contains(c, '{CATEGORY}'))), false)
"""

# Listings with exactly the target category.
CATEGORY_FILTER_EXACT_SQL = f"""
SELECT * FROM ({UNIFIED_LISTINGS_SQL}) WHERE COALESCE(list_contains(categories, '{CATEGORY}'), false)
"""

# Occurrences of each category over all listings.
CATEGORY_FREQUENCY_SQL = f"""
SELECT category, count(*) AS n
FROM (SELECT UNNEST(categories) AS category FROM ({UNIFIED_LISTINGS_SQL}))
WHERE category IS NOT NULL
GROUP BY category
"""

# The ten most frequent categories, ranked.
TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category, n
FROM ({CATEGORY_FREQUENCY_SQL})
ORDER BY n DESC, category
LIMIT 10
"""

# The category pie with its metrics.
CATEGORY_SHARE_SQL = f"""
SELECT rank, category, n, n / sum(n) OVER () AS share,
       count(*) OVER () AS shown_categories,
       (SELECT count(*) FROM ({CATEGORY_FREQUENCY_SQL})) AS total_categories,
       first(category) OVER (ORDER BY rank) AS most_common,
       first(n) OVER (ORDER BY rank) AS most_common_n
FROM ({TOP_CATEGORIES_SQL})
"""

# Per site and category: listings carrying it and their share of the site.
SITE_CATEGORY_MIX_SQL = f"""
WITH placed AS (
    SELECT row_number() OVER () AS rid, * FROM ({UNIFIED_LISTINGS_SQL}) WHERE cluster_id IS NOT NULL
),
per_site AS (SELECT cluster_id, count(*) AS total FROM placed GROUP BY cluster_id),
pairs AS (
    SELECT DISTINCT rid, cluster_id, category
    FROM (SELECT rid, cluster_id, UNNEST(categories) AS category FROM placed)
    WHERE category IS NOT NULL
)
SELECT p.cluster_id, p.category, count(*) AS listings, count(*) / any_value(s.total) AS share
FROM pairs p JOIN per_site s USING (cluster_id)
GROUP BY p.cluster_id, p.category
"""

# The newest catalog version as one row per site, key order as probe order.
LATEST_SITE_CATALOG_SQL = """
WITH newest AS (
    SELECT CAST(catalog_json AS JSON) AS doc FROM site_catalog ORDER BY written_at DESC, version DESC LIMIT 1
),
keys AS (SELECT doc, UNNEST(json_keys(doc)) AS k, UNNEST(range(CAST(len(json_keys(doc)) AS BIGINT))) AS probe_seq FROM newest)
SELECT CAST(k AS INTEGER) AS cluster_id,
       CAST(json_extract_string(doc, '$."' || k || '".latitude') AS DOUBLE) AS lat,
       CAST(json_extract_string(doc, '$."' || k || '".longitude') AS DOUBLE) AS long,
       probe_seq
FROM keys
"""

# The heat points of the default strategy.
HEAT_POINTS_SQL = f"""
SELECT s.cluster_id, c.lat, c.long, s.score
FROM ({SITE_STRATEGY_SCORING_SQL}) s LEFT JOIN ({LATEST_SITE_CATALOG_SQL}) c USING (cluster_id)
WHERE s.strategy = '{STRATEGY}'
"""

# The dashboard table of the six best sites of the default strategy.
DASHBOARD_TOP_SITES_SQL = f"""
WITH top AS (SELECT * FROM ({SITE_STRATEGY_SCORING_SQL}) WHERE strategy = '{STRATEGY}' AND rank <= 6),
counts AS (SELECT cluster_id, count(*) AS location_count FROM ({UNIFIED_LISTINGS_SQL}) GROUP BY cluster_id)
SELECT t.rank, t.cluster_id, round_even(t.score, 2) AS score,
       CAST(COALESCE(n.location_count, 0) AS BIGINT) AS location_count,
       round_even(c.lat, 6) AS lat, round_even(c.long, 6) AS long
FROM top t LEFT JOIN counts n USING (cluster_id) LEFT JOIN ({LATEST_SITE_CATALOG_SQL}) c USING (cluster_id)
"""

# The dashboard metrics over the six best sites.
TOP_SITES_SUMMARY_SQL = f"""
SELECT avg(score) AS avg_score, max(score) AS max_score,
       CAST(COALESCE(sum(location_count), 0) AS BIGINT) AS total_locations, avg(location_count) AS avg_locations
FROM ({DASHBOARD_TOP_SITES_SQL})
"""

# Box-plot statistics of the default strategy's scores.
SCORE_BOX_STATS_SQL = f"""
WITH v AS (SELECT score FROM ({RANKED_SITES_SQL}) WHERE score IS NOT NULL),
q AS (SELECT quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
             quantile_cont(score, 0.75) AS q3 FROM v)
SELECT count(*) AS n, min(score) AS min, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       max(score) AS max, avg(score) AS mean,
       min(score) FILTER (WHERE score >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(score) FILTER (WHERE score <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE score < q1 - 1.5 * (q3 - q1) OR score > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v, q
"""

# Stored strategy names with their display names.
STRATEGY_LABEL_SQL = """
SELECT strategy, display, replace(display, ' ', '_') AS back
FROM (SELECT strategy, replace(strategy, '_', ' ') AS display
      FROM (VALUES ('Low_Capital_Low_Risk'), ('Low_Capital_High_Risk'),
                   ('High_Capital_High_Risk'), ('High_Capital_Low_Risk')) t(strategy))
"""

# The default strategy's scores in 30 equal-width bins, empty bins included.
SCORE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT score FROM ({RANKED_SITES_SQL}) WHERE score IS NOT NULL),
b AS (SELECT min(score) AS lo, max(score) AS hi FROM v HAVING count(*) > 0),
binned AS (
    SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((score - lo) / ((hi - lo) / 30.0)) AS BIGINT) + 1, 30) END AS bin
    FROM v, b
),
counts AS (SELECT bin, count(*) AS sites FROM binned GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 30.0) END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * ((hi - lo) / 30.0) END AS upper,
       CAST(COALESCE(c.sites, 0) AS BIGINT) AS sites
FROM b, (SELECT UNNEST(range(1, 31)) AS bin) g LEFT JOIN counts c ON c.bin = g.bin
"""

# Dashboard categories, in the order the dashboard lists them.
_SWEEP_CATEGORIES = [
    "Mexican", "Italian", "Chinese", "Japanese", "Korean", "Indian", "Thai", "Mediterranean",
    "American", "Fast Food", "Pizza", "Burgers", "Seafood", "Barbeque", "Food Trucks", "Cafes",
    "Coffee & Tea", "Desserts", "Bakeries", "Breakfast & Brunch",
]


def _sweep_norm(x: str) -> str:
    w = "OVER (PARTITION BY category)"
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN max({x}) {w} = min({x}) {w} THEN 0.0 "
            f"ELSE ({x} - min({x}) {w}) / (max({x}) {w} - min({x}) {w}) END AS norm_{x}")


# Top six sites per dashboard category and strategy, each category scaled on its own.
CATEGORY_SWEEP_RANKINGS_SQL = f"""
WITH listings AS (SELECT * FROM ({UNIFIED_LISTINGS_SQL}) WHERE cluster_id IS NOT NULL),
density AS (SELECT cluster_id, count(*) AS business_density FROM listings GROUP BY cluster_id),
cats AS (SELECT UNNEST({_SWEEP_CATEGORIES!r}) AS category),
matched AS (
    SELECT c.category, l.* FROM listings l, cats c
    WHERE COALESCE(list_bool_or(list_transform(l.categories, lambda x: contains(x, c.category))), false)
),
profiles AS (
    SELECT category, cluster_id, count(*) AS category_count,
           CAST(COALESCE(sum(review_count), 0) AS BIGINT) AS total_footfall,
           avg(rating) AS avg_rating, avg(price_category) AS avg_price
    FROM matched GROUP BY category, cluster_id
),
scaled AS (
    SELECT *, {_sweep_norm('total_footfall')}, {_sweep_norm('avg_rating')}, {_sweep_norm('avg_price')},
           {_sweep_norm('category_count')}
    FROM profiles
),
scored AS (
    {" UNION ALL ".join(f"SELECT category, '{n}' AS strategy, cluster_id, {f} AS score FROM scaled" for n, f in STRATEGY_FORMULAS.items())}
)
SELECT category, strategy, CAST(rank AS INTEGER) AS rank, cluster_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY category, strategy ORDER BY score DESC NULLS LAST, cluster_id) AS rank
      FROM scored)
WHERE rank <= 6
"""

# Each catalog site as a '(lat, long)' label with four decimals, and the label read back.
CENTRE_LABEL_SQL = f"""
SELECT cluster_id, label,
       CAST(trim(split_part(trim(label, '()'), ',', 1)) AS DOUBLE) AS lat_parsed,
       CAST(trim(split_part(trim(label, '()'), ',', 2)) AS DOUBLE) AS long_parsed
FROM (SELECT cluster_id,
             '(' || printf('%.4f', round_even(lat, 4)) || ', ' || printf('%.4f', round_even(long, 4)) || ')' AS label
      FROM ({LATEST_SITE_CATALOG_SQL}))
"""

# The stored output of the default category under the low capital, low risk strategy.
STRATEGY_OUTPUT_SCAN_SQL = f"""
SELECT strategy, rank, cluster_id, score, category_count, total_footfall, avg_rating, avg_price, business_density
FROM ({SITE_STRATEGY_SCORING_SQL}) WHERE strategy = 'Low_Capital_Low_Risk'
"""

# The full run's result: every strategy's ranking for the default category.
PROCESS_AND_ANALYZE_SQL = f"SELECT strategy, rank, cluster_id, score FROM ({SITE_STRATEGY_SCORING_SQL})"
