"""Reference SQL of the jobs on the market around the sites, for DuckDB over the stored tables."""

from siterank.plans.feeds_sql import UNIFIED_LISTINGS_SQL
from siterank.plans.scoring_sql import LATEST_SITE_CATALOG_SQL

# Every result position that no usable response covers, in runs of at most 50 from the start of each gap.
MISSING_PROBE_REQUESTS_SQL = f"""
WITH usable AS (
    SELECT DISTINCT cluster_id, response_id, requested_at, request_offset, request_limit, CAST(body->>'$.total' AS BIGINT) AS total
    FROM (SELECT * FROM api_responses WHERE status = 200 AND json_valid(body))
    WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.businesses') = 'ARRAY' AND json_type(body, '$.total') IN ('UBIGINT', 'BIGINT')
      AND CAST(body->>'$.total' AS BIGINT) >= 0
), wanted AS (
    SELECT c.cluster_id, any_value(c.lat) AS lat, any_value(c.long) AS long, coalesce(arg_max(total, (requested_at, response_id)), 50) AS total
    FROM ({LATEST_SITE_CATALOG_SQL}) c LEFT JOIN usable u ON u.cluster_id = c.cluster_id GROUP BY c.cluster_id
), positions AS (
    SELECT cluster_id, lat, long, unnest(range(total)) AS pos FROM wanted
), missing AS (
    SELECT *, pos - row_number() OVER (PARTITION BY cluster_id ORDER BY pos) AS run FROM positions p
    WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.cluster_id = p.cluster_id AND p.pos >= request_offset AND p.pos < request_offset + request_limit)
), placed AS (
    SELECT *, (pos - min(pos) OVER (PARTITION BY cluster_id, run)) // 50 AS part FROM missing
)
SELECT cluster_id, lat, long, min(pos) AS request_offset, count(*) AS request_limit FROM placed GROUP BY cluster_id, lat, long, run, part
"""

# Each listing's reviews against those in its last earlier snapshot with a count.
SITE_REVIEW_GROWTH_SQL = """
WITH counted AS (
    SELECT DISTINCT id, snapshot, cluster_id, review_count, epoch(strptime(snapshot, '%Y%m%d_%H%M%S')) / 86400 AS day
    FROM api_snapshot_rows WHERE review_count IS NOT NULL
), compared AS (
    SELECT *, review_count - lag(review_count) OVER w AS gain, day - lag(day) OVER w AS days FROM counted WINDOW w AS (PARTITION BY id ORDER BY snapshot)
)
SELECT cluster_id, snapshot, count(*) AS listings, CAST(sum(gain) AS BIGINT) AS new_reviews, sum(gain / days) AS reviews_per_day
FROM compared WHERE gain IS NOT NULL GROUP BY cluster_id, snapshot
"""

# The dashboard's categories.
_CATEGORIES = [
    "Mexican", "Italian", "Chinese", "Japanese", "Korean", "Indian", "Thai", "Mediterranean", "American", "Fast Food", "Pizza", "Burgers",
    "Seafood", "Barbeque", "Food Trucks", "Cafes", "Coffee & Tea", "Desserts", "Bakeries", "Breakfast & Brunch",
]

# Every site against every category that none of its listings has, and the way to the nearest such listing.
UNSERVED_CATEGORY_SITES_SQL = f"""
WITH listings AS MATERIALIZED ({UNIFIED_LISTINGS_SQL}),
served AS (
    SELECT DISTINCT category, id, source, cluster_id, lat, long
    FROM listings, (SELECT unnest({_CATEGORIES}) AS category) WHERE len(list_filter(categories, lambda c: contains(c, category))) > 0
), sites AS (
    SELECT cluster_id, count(*) AS business_density, CAST(coalesce(sum(review_count), 0) AS BIGINT) AS total_footfall
    FROM listings WHERE cluster_id IS NOT NULL GROUP BY cluster_id
), unserved AS (
    SELECT category, s.* FROM sites s, (SELECT unnest({_CATEGORIES}) AS category) c
    WHERE NOT EXISTS (SELECT 1 FROM served x WHERE x.category = c.category AND x.cluster_id = s.cluster_id)
), near AS (
    SELECT category, c.cluster_id, min(2 * 6371008.8 * asin(least(1, sqrt(
        pow(sin(radians(s.lat - c.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(s.long - c.long) / 2), 2))))) AS nearest_m
    FROM served s, ({LATEST_SITE_CATALOG_SQL}) c WHERE s.lat IS NOT NULL AND s.long IS NOT NULL GROUP BY category, c.cluster_id
)
SELECT u.category, CAST(row_number() OVER (PARTITION BY u.category ORDER BY total_footfall DESC, u.cluster_id) AS INTEGER) AS rank,
       u.cluster_id, business_density, total_footfall, nearest_m
FROM unserved u LEFT JOIN near n ON n.category = u.category AND n.cluster_id = u.cluster_id
"""
