-- Total mode-full revenue per scope.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: scope
SELECT sc.scope, coalesce((SELECT sum(CAST(coalesce(sites_nominal,0) AS DOUBLE)*(coalesce(impl_addressable_pct,0)/100*coalesce(impl_avg_ticket_usd,0)+coalesce(sub_addressable_pct,0)/100*coalesce(sub_arpu_monthly_usd,0)*36)) FROM (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn=1) c WHERE sc.scope='all' OR c.country_code=sc.scope),0) total_usd FROM (SELECT code scope FROM countries UNION ALL SELECT 'all') sc
