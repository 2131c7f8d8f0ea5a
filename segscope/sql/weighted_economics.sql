-- Sites, revenue and site-weighted unit economics per scope and profile.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: scope,profile_id
WITH cells AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn = 1), usd AS (SELECT *, CAST(coalesce(sites_nominal, 0) AS DOUBLE) * coalesce(impl_addressable_pct, 0) / 100 * coalesce(impl_avg_ticket_usd, 0) impl_usd,
 CAST(coalesce(sites_nominal, 0) AS DOUBLE) * coalesce(sub_addressable_pct, 0) / 100 * coalesce(sub_arpu_monthly_usd, 0) * 36 sub_usd FROM cells)
, x AS (SELECT s.scope, u.* FROM usd u JOIN (SELECT code scope FROM countries UNION ALL SELECT 'all') s ON s.scope IN ('all', u.country_code))
, g AS (SELECT scope, profile_id, coalesce(sum(sites_nominal), 0) sites,
 coalesce(sum(impl_usd) FILTER (sites_nominal <> 0), 0) impl_usd, coalesce(sum(sub_usd) FILTER (sites_nominal <> 0), 0) sub_usd,
 sum(impl_addressable_pct * sites_nominal) a, sum(impl_avg_ticket_usd * sites_nominal) b,
 sum(sub_addressable_pct * sites_nominal) c, sum(sub_arpu_monthly_usd * 12 * sites_nominal) d FROM x GROUP BY ALL)
SELECT scope, profile_id, CAST(sites AS BIGINT) sites, impl_usd, sub_usd,
 CASE WHEN sites <> 0 THEN CAST(floor(CAST(coalesce(a, 0) AS DOUBLE) / sites + 0.5) AS BIGINT) END impl_pct,
 CASE WHEN sites <> 0 THEN CAST(floor(CAST(coalesce(b, 0) AS DOUBLE) / sites + 0.5) AS BIGINT) END ticket,
 CASE WHEN sites <> 0 THEN CAST(floor(CAST(coalesce(c, 0) AS DOUBLE) / sites + 0.5) AS BIGINT) END sub_pct,
 CASE WHEN sites <> 0 THEN CAST(floor(CAST(coalesce(d, 0) AS DOUBLE) / sites + 0.5) AS BIGINT) END annual_arpu
FROM g
