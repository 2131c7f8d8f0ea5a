-- Mode-full value per cell, both marginals and the grand total.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: country_code,profile_id
SELECT country_code, profile_id, sum(CAST(coalesce(sites_nominal,0) AS DOUBLE)*(coalesce(impl_addressable_pct,0)/100*coalesce(impl_avg_ticket_usd,0)+coalesce(sub_addressable_pct,0)/100*coalesce(sub_arpu_monthly_usd,0)*36)) usd FROM (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn=1) GROUP BY CUBE(country_code, profile_id)
