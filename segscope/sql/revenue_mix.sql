-- Share of one-off and recurring revenue per profile at three years.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: profile_id
WITH c AS (SELECT profile_id, sum(CAST(coalesce(sites_nominal,0) AS DOUBLE)*coalesce(impl_addressable_pct,0)/100*coalesce(impl_avg_ticket_usd,0)) i, sum(CAST(coalesce(sites_nominal,0) AS DOUBLE)*coalesce(sub_addressable_pct,0)/100*coalesce(sub_arpu_monthly_usd,0)*36) s FROM (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn=1) GROUP BY 1)
 SELECT p.id profile_id, CASE WHEN coalesce(c.i+c.s,0)=0 THEN 0.5 ELSE c.i/(c.i+c.s) END impl_share, 1-CASE WHEN coalesce(c.i+c.s,0)=0 THEN 0.5 ELSE c.i/(c.i+c.s) END sub_share FROM profiles p LEFT JOIN c ON c.profile_id=p.id
