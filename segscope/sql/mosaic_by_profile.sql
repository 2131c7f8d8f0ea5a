-- Mosaic rectangles: profiles side by side by total, countries stacked.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: profile_id,country_code
WITH v AS (SELECT c.profile_id, c.country_code, p.ord, k.ord cord, CAST(coalesce(sites_nominal,0) AS DOUBLE)*(coalesce(impl_addressable_pct,0)/100*coalesce(impl_avg_ticket_usd,0)+coalesce(sub_addressable_pct,0)/100*coalesce(sub_arpu_monthly_usd,0)*36) usd FROM (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn=1) c JOIN profiles p ON p.id=c.profile_id JOIN countries k ON k.code=c.country_code),
 nz AS (SELECT * FROM v WHERE usd<>0), pt AS (SELECT profile_id, ord, sum(usd) pt FROM nz GROUP BY ALL HAVING sum(usd)>0),
 pw AS (SELECT profile_id, pt, pt/(SELECT sum(usd) FROM nz) width, coalesce(sum(pt/(SELECT sum(usd) FROM nz)) OVER (ORDER BY pt DESC, ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),0) x0 FROM pt)
 SELECT nz.profile_id, nz.country_code, x0, width, coalesce(sum(usd/pw.pt) OVER (PARTITION BY nz.profile_id ORDER BY cord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),0) y0, usd/pw.pt height FROM nz JOIN pw USING (profile_id)
