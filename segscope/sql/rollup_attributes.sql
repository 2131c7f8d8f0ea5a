-- Market attributes of every profile over its countries.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: profile_id
WITH cells AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn = 1)
, g AS (SELECT profile_id, min(brands_range_low) brands_low, max(brands_range_high) brands_high,
 sum(bms_penetration_value * sites_nominal) FILTER (sites_nominal > 0) b, sum(sites_nominal) FILTER (sites_nominal > 0 AND bms_penetration_value IS NOT NULL) nb,
 sum(CAST(typical_site_sqft_nominal AS HUGEINT) * sites_nominal) FILTER (sites_nominal > 0) f, sum(sites_nominal) FILTER (sites_nominal > 0 AND typical_site_sqft_nominal IS NOT NULL) nf,
 count(DISTINCT nullif(market_concentration_value, '')) kinds, min(nullif(market_concentration_value, '')) kind FROM cells GROUP BY 1)
SELECT profile_id, brands_low, brands_high, floor(CAST(b * 10 AS DOUBLE) / nb + 0.5) / 10 bms, CAST(floor(CAST(f AS DOUBLE) / nf + 0.5) AS BIGINT) sqft,
 CASE WHEN kinds > 1 THEN 'varies' ELSE kind END concentration FROM g
