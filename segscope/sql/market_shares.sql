-- Each cell's share of the total, of its country and of its profile.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: profile_id,country_code
WITH v AS (SELECT profile_id, country_code, CAST(coalesce(sites_nominal,0) AS DOUBLE)*(coalesce(impl_addressable_pct,0)/100*coalesce(impl_avg_ticket_usd,0)+coalesce(sub_addressable_pct,0)/100*coalesce(sub_arpu_monthly_usd,0)*36) usd FROM (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn=1))
 SELECT profile_id, country_code, usd, usd/nullif(sum(usd) OVER (),0) share_total, usd/nullif(sum(usd) OVER (PARTITION BY country_code),0) share_country, usd/nullif(sum(usd) OVER (PARTITION BY profile_id),0) share_profile, sum(usd) OVER (PARTITION BY country_code)/nullif(sum(usd) OVER (),0) country_share FROM v
