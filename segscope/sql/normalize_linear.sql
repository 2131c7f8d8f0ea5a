-- Linear impact score on 1..10 per scope.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: scope,profile_id
WITH c AS (SELECT profile_id, country_code, CAST(coalesce(sites_nominal,0) AS DOUBLE)*(coalesce(impl_addressable_pct,0)/100*coalesce(impl_avg_ticket_usd,0)+coalesce(sub_addressable_pct,0)/100*coalesce(sub_arpu_monthly_usd,0)*36) usd FROM (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn=1)),
 i AS (SELECT sc.scope, p.id profile_id, coalesce((SELECT sum(usd) FROM c WHERE c.profile_id=p.id AND (sc.scope='all' OR c.country_code=sc.scope)),0) impact_usd FROM (SELECT code scope FROM countries UNION ALL SELECT 'all') sc, profiles p)
 SELECT scope, profile_id, impact_usd, 1+9*least(1,greatest(0, impact_usd/greatest(max(impact_usd) OVER (PARTITION BY scope),1))) impact_score FROM i
