-- Mosaic rectangles: countries side by side, profiles stacked by overall total.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: country_code,profile_id
WITH v AS (SELECT c.profile_id, c.country_code, p.ord, k.ord cord, CAST(coalesce(sites_nominal,0) AS DOUBLE)*(coalesce(impl_addressable_pct,0)/100*coalesce(impl_avg_ticket_usd,0)+coalesce(sub_addressable_pct,0)/100*coalesce(sub_arpu_monthly_usd,0)*36) usd FROM (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn=1) c JOIN profiles p ON p.id=c.profile_id JOIN countries k ON k.code=c.country_code),
 pt AS (SELECT profile_id, sum(usd) pt FROM v GROUP BY 1), nz AS (SELECT v.*, pt.pt FROM v JOIN pt USING (profile_id) WHERE usd<>0),
 cs AS (SELECT country_code, cord, sum(usd) cs FROM nz GROUP BY ALL), cw AS (SELECT country_code, cs, cs/(SELECT sum(usd) FROM nz) width, coalesce(sum(cs/(SELECT sum(usd) FROM nz)) OVER (ORDER BY cord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),0) x0 FROM cs)
 SELECT nz.country_code, profile_id, x0, width, coalesce(sum(usd/cw.cs) OVER (PARTITION BY nz.country_code ORDER BY pt DESC, ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),0) y0, usd/cw.cs height FROM nz JOIN cw USING (country_code)
