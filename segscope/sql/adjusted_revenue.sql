-- Revenue of every cell, with manual overrides where they exist.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: profile_id,country_code
WITH cells AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn = 1), usd AS (SELECT *, CAST(coalesce(sites_nominal, 0) AS DOUBLE) * coalesce(impl_addressable_pct, 0) / 100 * coalesce(impl_avg_ticket_usd, 0) impl_usd,
 CAST(coalesce(sites_nominal, 0) AS DOUBLE) * coalesce(sub_addressable_pct, 0) / 100 * coalesce(sub_arpu_monthly_usd, 0) * 36 sub_usd FROM cells)
SELECT profile_id, country_code, impl_usd, sub_usd, coalesce(CAST(impl_adjusted_impact_usd AS DOUBLE), impl_usd) impl_final,
 coalesce(CAST(sub_adjusted_impact_usd AS DOUBLE), sub_usd) sub_final FROM usd
