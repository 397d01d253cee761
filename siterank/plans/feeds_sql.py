"""Reference SQL of the feed jobs, for DuckDB over the stored tables as views.

Each constant states what one job returns, written independently of the Spark code, so
tests can compare the two. JSON is read with DuckDB's JSON functions and scripts are
found with the same pattern the page extractor uses.
"""

# Usable API responses (stored copies once) to one row per business object.
API_BUSINESS_ROWS_SQL = r"""
WITH responses AS (
    SELECT DISTINCT ON (response_id) response_id, cluster_id, probe_seq, status, body
    FROM api_responses
),
docs AS (
    SELECT response_id, cluster_id, probe_seq,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
    FROM responses
    WHERE status = 200 AND body IS NOT NULL
),
arrays AS (
    SELECT * FROM docs
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.businesses') = 'ARRAY'
),
elements AS (
    SELECT response_id, cluster_id, probe_seq,
           UNNEST(json_extract(doc, '$.businesses[*]')) AS b,
           UNNEST(range(CAST(json_array_length(doc, '$.businesses') AS BIGINT))) AS position
    FROM arrays
)
SELECT response_id, cluster_id, probe_seq, CAST(position AS INTEGER) AS position,
       json_extract_string(b, '$.id') AS id,
       json_extract_string(b, '$.alias') AS alias,
       json_extract_string(b, '$.name') AS name,
       TRY_CAST(json_extract_string(b, '$.review_count') AS BIGINT) AS review_count,
       TRY_CAST(json_extract_string(b, '$.rating') AS DOUBLE) AS rating,
       json_extract_string(b, '$.price') AS price,
       TRY_CAST(json_extract_string(b, '$.distance') AS DOUBLE) AS distance,
       COALESCE(list_transform(json_extract(b, '$.categories[*]'),
                lambda c: CASE WHEN json_type(c) = 'OBJECT' THEN json_extract_string(c, '$.title')
                          ELSE json_extract_string(c, '$') END), []) AS category_titles,
       TRY_CAST(json_extract_string(b, '$.coordinates.latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(b, '$.coordinates.longitude') AS DOUBLE) AS longitude
FROM elements
WHERE json_type(b) = 'OBJECT'
"""

# Responses that yield no business, with the first reason that applies.
API_RESPONSE_QUARANTINE_SQL = r"""
WITH responses AS (
    SELECT DISTINCT ON (response_id) response_id, cluster_id, probe_seq, status, body
    FROM api_responses
),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM responses
),
judged AS (
    SELECT response_id, cluster_id, probe_seq, status,
           CASE WHEN status <> 200 THEN 'status'
                WHEN body IS NULL THEN 'null_body'
                WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'bad_json'
                WHEN COALESCE(json_type(doc, '$.businesses'), '') <> 'ARRAY' THEN 'no_businesses'
                WHEN NOT list_bool_or(list_transform(json_extract(doc, '$.businesses[*]'),
                                                     lambda e: json_type(e) = 'OBJECT'))
                     OR json_array_length(doc, '$.businesses') = 0 THEN 'empty_businesses'
           END AS reason
    FROM parsed
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

_PRICE_SYMBOLS = """CAST(CASE {c} WHEN '$' THEN 1 WHEN '$$' THEN 2 WHEN '$$$' THEN 3 WHEN '$$$$' THEN 4 ELSE 2 END AS INTEGER)"""
_PRICE_BANDS = """CAST(CASE {c} WHEN 'Budget' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Expensive' THEN 3
                  WHEN 'Very Expensive' THEN 4 ELSE 2 END AS INTEGER)"""

# Every API business occurrence as the ten unified columns with its ordering columns.
API_LISTING_NORMALIZE_SQL = f"""
SELECT response_id, probe_seq, CAST(0 AS INTEGER) AS script_ordinal, position,
       id, name, review_count, rating, category_titles AS categories,
       latitude AS lat, longitude AS long, {_PRICE_SYMBOLS.format(c='price')} AS price_category,
       cluster_id, 'yelp' AS source
FROM ({API_BUSINESS_ROWS_SQL})
"""

# One API listing per id: the smallest (probe_seq, position, response_id).
API_FIRST_PROBE_DEDUP_SQL = f"""
SELECT id, name, review_count, rating, categories, lat, long, price_category, cluster_id, source,
       probe_seq, position
FROM ({API_LISTING_NORMALIZE_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY probe_seq, position, response_id) = 1
"""

# Every distinct API price text with its level.
PRICE_FROM_SYMBOLS_SQL = f"""
SELECT price, {_PRICE_SYMBOLS.format(c='price')} AS price_category
FROM (SELECT DISTINCT price FROM ({API_BUSINESS_ROWS_SQL}))
"""

_LISTING_PATH = "$.windowVariables.__INITIAL_STATE__.multiSearch.restaurants"
_SCRIPT_PATTERN = r"""(?is)<script\b[^>]*?\btype\s*=\s*["']application/json["'][^>]*>(.*?)</script\s*>"""
_OBJECT_PATHS = [
    "$.urls", "$.urls.profileLink", "$.priceBand", "$.neighborhood", "$.statistics",
    "$.statistics.reviews", "$.statistics.reviews.ratings", "$.statistics.reviews.ratings.overall",
    "$.primaryCuisine", "$.coordinates", "$.address", "$.topReview", "$.contactInformation",
    "$.features",
]
_MALFORMED = " OR ".join(f"COALESCE(json_type(item, '{p}') <> 'OBJECT', false)" for p in _OBJECT_PATHS)

# Kept items of the used scripts of status-200 pages, as 25 flat fields.
PAGE_RESTAURANT_ITEMS_SQL = f"""
WITH scripts AS (
    SELECT page_id, cluster_id, probe_seq,
           UNNEST(s) AS script, UNNEST(range(CAST(len(s) AS BIGINT))) AS script_ordinal
    FROM (SELECT *, regexp_extract_all(html, '{_SCRIPT_PATTERN.replace("'", "''")}', 1) AS s
          FROM search_pages WHERE status = 200)
),
docs AS (
    SELECT page_id, cluster_id, probe_seq, script_ordinal,
           CASE WHEN json_valid(script) THEN CAST(script AS JSON) END AS doc
    FROM scripts
),
used AS (
    SELECT * FROM docs
    WHERE json_type(doc, '{_LISTING_PATH}') = 'ARRAY' AND json_array_length(doc, '{_LISTING_PATH}') > 0
),
items AS (
    SELECT page_id, cluster_id, probe_seq, script_ordinal,
           UNNEST(json_extract(doc, '{_LISTING_PATH}[*]')) AS item,
           UNNEST(range(CAST(json_array_length(doc, '{_LISTING_PATH}') AS BIGINT))) AS position
    FROM used
)
SELECT page_id, cluster_id, probe_seq, CAST(script_ordinal AS INTEGER) AS script_ordinal,
       CAST(position AS INTEGER) AS position,
       TRY_CAST(json_extract_string(item, '$.restaurantId') AS BIGINT) AS restaurantId,
       json_extract_string(item, '$.name') AS name,
       json_extract_string(item, '$.type') AS type,
       json_extract_string(item, '$.urls.profileLink.link') AS profileLink,
       json_extract_string(item, '$.priceBand.name') AS priceBand,
       json_extract_string(item, '$.priceBand.currencySymbol') AS currencySymbol,
       json_extract_string(item, '$.neighborhood.name') AS neighborhood,
       TRY_CAST(json_extract_string(item, '$.statistics.recentReservationCount') AS BIGINT) AS recentReservations,
       TRY_CAST(json_extract_string(item, '$.statistics.reviews.allTimeTextReviewCount') AS BIGINT) AS reviewCount,
       TRY_CAST(json_extract_string(item, '$.statistics.reviews.ratings.overall.rating') AS DOUBLE) AS rating,
       json_extract_string(item, '$.primaryCuisine.name') AS primaryCuisine,
       TRY_CAST(json_extract_string(item, '$.isPromoted') AS BOOLEAN) AS isPromoted,
       COALESCE(list_filter(json_keys(item, '$.features'),
                lambda k: CAST(json_extract(json_extract(item, '$.features'), '$."' || k || '"') AS VARCHAR) = 'true'),
                []) AS features,
       json_extract_string(item, '$.diningStyle') AS diningStyle,
       TRY_CAST(json_extract_string(item, '$.coordinates.latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(item, '$.coordinates.longitude') AS DOUBLE) AS longitude,
       json_extract_string(item, '$.address.line1') AS address_line1,
       json_extract_string(item, '$.address.line2') AS address_line2,
       json_extract_string(item, '$.address.city') AS city,
       json_extract_string(item, '$.address.state') AS state,
       json_extract_string(item, '$.address.postCode') AS postcode,
       json_extract_string(item, '$.description') AS description,
       json_extract_string(item, '$.topReview.highlightedText') AS topReview,
       TRY_CAST(json_extract_string(item, '$.hasTakeout') AS BOOLEAN) AS hasTakeout,
       json_extract_string(item, '$.contactInformation.formattedPhoneNumber') AS phone
FROM items
WHERE json_type(item) = 'OBJECT' AND NOT ({_MALFORMED})
"""

# Every kept page item as the ten unified columns with its ordering columns.
PAGE_LISTING_NORMALIZE_SQL = f"""
SELECT page_id, probe_seq, script_ordinal, position,
       CAST(restaurantId AS VARCHAR) AS id, name, reviewCount AS review_count, rating,
       CASE WHEN primaryCuisine IS NULL THEN CAST([] AS VARCHAR[]) ELSE [primaryCuisine] END AS categories,
       latitude AS lat, longitude AS long, {_PRICE_BANDS.format(c='priceBand')} AS price_category,
       cluster_id, 'opentable' AS source
FROM ({PAGE_RESTAURANT_ITEMS_SQL})
"""

# One page listing per id: the smallest (probe_seq, script_ordinal, position, page_id).
PAGE_FIRST_PROBE_DEDUP_SQL = f"""
SELECT id, name, review_count, rating, categories, lat, long, price_category, cluster_id, source,
       probe_seq, script_ordinal, position
FROM ({PAGE_LISTING_NORMALIZE_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY probe_seq, script_ordinal, position, page_id) = 1
"""

# Both de-duplicated feeds stacked, API first.
UNION_LISTINGS_SQL = f"""
SELECT 0 AS source_rank, id, name, review_count, rating, categories, lat, long, price_category,
       cluster_id, source, probe_seq, CAST(0 AS INTEGER) AS script_ordinal, position
FROM ({API_FIRST_PROBE_DEDUP_SQL})
UNION ALL
SELECT 1 AS source_rank, id, name, review_count, rating, categories, lat, long, price_category,
       cluster_id, source, probe_seq, script_ordinal, position
FROM ({PAGE_FIRST_PROBE_DEDUP_SQL})
"""

# One listing per exact (name, lat, long); the API feed wins, then probe order.
UNIFIED_LISTINGS_SQL = f"""
SELECT id, name, review_count, rating, categories, lat, long, price_category, cluster_id, source
FROM ({UNION_LISTINGS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY name, lat, long
    ORDER BY source_rank, probe_seq, script_ordinal, position, id NULLS FIRST) = 1
"""

# Every distinct page price band with its level.
PRICE_FROM_BAND_SQL = f"""
SELECT priceBand, {_PRICE_BANDS.format(c='priceBand')} AS price_category
FROM (SELECT DISTINCT priceBand FROM ({PAGE_RESTAURANT_ITEMS_SQL}))
"""

# Every distinct primary cuisine as a category list.
CUISINE_TO_CATEGORIES_SQL = f"""
SELECT primaryCuisine,
       CASE WHEN primaryCuisine IS NULL THEN CAST([] AS VARCHAR[]) ELSE [primaryCuisine] END AS categories
FROM (SELECT DISTINCT primaryCuisine FROM ({PAGE_RESTAURANT_ITEMS_SQL}))
"""

# The switched-on features of every kept item.
ENABLED_FEATURES_SQL = f"""
SELECT page_id, script_ordinal, position, features FROM ({PAGE_RESTAURANT_ITEMS_SQL})
"""

# Per stored page: scripts found and used, items in the used scripts, items kept and dropped.
PAGE_EXTRACT_REPORT_SQL = f"""
WITH scripts AS (
    SELECT page_id, UNNEST(s) AS script
    FROM (SELECT page_id, regexp_extract_all(html, '{_SCRIPT_PATTERN.replace("'", "''")}', 1) AS s
          FROM search_pages WHERE status = 200)
),
docs AS (SELECT page_id, CASE WHEN json_valid(script) THEN CAST(script AS JSON) END AS doc FROM scripts),
used AS (
    SELECT page_id, doc FROM docs
    WHERE json_type(doc, '{_LISTING_PATH}') = 'ARRAY' AND json_array_length(doc, '{_LISTING_PATH}') > 0
),
items AS (SELECT page_id, UNNEST(json_extract(doc, '{_LISTING_PATH}[*]')) AS item FROM used),
per_page AS (
    SELECT p.page_id,
           (SELECT count(*) FROM scripts s WHERE s.page_id = p.page_id) AS scripts,
           (SELECT count(*) FROM used u WHERE u.page_id = p.page_id) AS used_scripts,
           (SELECT count(*) FROM items i WHERE i.page_id = p.page_id) AS items,
           (SELECT count(*) FROM items i WHERE i.page_id = p.page_id
              AND json_type(item) = 'OBJECT' AND NOT ({_MALFORMED})) AS kept_items
    FROM search_pages p
)
SELECT p.page_id, p.status,
       CAST(CASE WHEN p.status = 200 THEN scripts ELSE 0 END AS INTEGER) AS scripts,
       CAST(CASE WHEN p.status = 200 THEN used_scripts ELSE 0 END AS INTEGER) AS used_scripts,
       CAST(CASE WHEN p.status = 200 THEN items ELSE 0 END AS INTEGER) AS items,
       CAST(CASE WHEN p.status = 200 THEN kept_items ELSE 0 END AS INTEGER) AS kept_items,
       CAST(CASE WHEN p.status = 200 THEN items - kept_items ELSE 0 END AS INTEGER) AS dropped_items
FROM search_pages p JOIN per_page USING (page_id)
"""

# One manifest row per source: zoned parcels with k = 1000, and each feed's first-probe rows
# with the number of catalog sites.
SOURCE_MANIFEST_SQL = f"""
WITH sites AS (
    SELECT count(*) AS n FROM (
        SELECT UNNEST(json_keys(CAST(catalog_json AS JSON))) AS k
        FROM (SELECT catalog_json FROM site_catalog ORDER BY written_at DESC, version DESC LIMIT 1))
),
counts AS (
    SELECT 'zoning' AS source,
           (SELECT count(*) FROM zoning_parcels WHERE ZONE_CMPLT IS NOT NULL AND ZONE_CMPLT <> '') AS row_count,
           CAST(1000 AS BIGINT) AS n_clusters
    UNION ALL
    SELECT 'yelp', (SELECT count(*) FROM ({API_FIRST_PROBE_DEDUP_SQL})), (SELECT n FROM sites)
    UNION ALL
    SELECT 'opentable', (SELECT count(*) FROM ({PAGE_FIRST_PROBE_DEDUP_SQL})), (SELECT n FROM sites)
)
SELECT source, row_count, n_clusters, row_count = 0 AS skipped FROM counts
"""
