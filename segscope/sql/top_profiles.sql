-- The ten largest profiles by mode-full value, their share and how many are left out.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: rank
WITH t AS (SELECT c.profile_id, p.ord, sum(CAST(coalesce(sites_nominal,0) AS DOUBLE)*(coalesce(impl_addressable_pct,0)/100*coalesce(impl_avg_ticket_usd,0)+coalesce(sub_addressable_pct,0)/100*coalesce(sub_arpu_monthly_usd,0)*36)) usd FROM (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn=1) c JOIN profiles p ON p.id=c.profile_id GROUP BY ALL)
 SELECT row_number() OVER (ORDER BY usd DESC, ord) rank, profile_id, usd, usd/(SELECT sum(usd) FROM t) share, greatest((SELECT count(*) FROM t)-10,0) n_more FROM t ORDER BY usd DESC, ord LIMIT 10
