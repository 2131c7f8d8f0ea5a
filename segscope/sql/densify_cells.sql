-- Every profile in every country, with the cell's values where one exists.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: profile_id,country_code
SELECT p.id profile_id, k.code country_code, c.profile_id IS NOT NULL has_cell, c.sites_nominal, c.impl_addressable_pct, c.impl_avg_ticket_usd, c.sub_addressable_pct, c.sub_arpu_monthly_usd FROM profiles p CROSS JOIN countries k LEFT JOIN (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn=1) c ON c.profile_id=p.id AND c.country_code=k.code
