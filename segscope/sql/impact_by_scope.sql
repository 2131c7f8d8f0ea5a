-- Impact per mode, scope and profile, summed and maxed over countries.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: mode,scope,profile_id
WITH c AS (SELECT profile_id, country_code, CAST(coalesce(sites_nominal,0) AS DOUBLE)*coalesce(impl_addressable_pct,0)/100*coalesce(impl_avg_ticket_usd,0) i, CAST(coalesce(sites_nominal,0) AS DOUBLE)*coalesce(sub_addressable_pct,0)/100*coalesce(sub_arpu_monthly_usd,0)*36 s FROM (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn=1)),
 m AS (SELECT * FROM (VALUES ('full'),('implementation_only'),('subscription_only')) t(mode)),
 v AS (SELECT m.mode, c.profile_id, c.country_code, CASE m.mode WHEN 'implementation_only' THEN i WHEN 'subscription_only' THEN s ELSE i+s END usd FROM c, m)
 SELECT m.mode, sc.scope, p.id profile_id,
  coalesce((SELECT sum(usd) FROM v WHERE v.mode=m.mode AND v.profile_id=p.id AND (sc.scope='all' OR v.country_code=sc.scope)),0) impact_sum,
  CASE WHEN sc.scope='all' THEN greatest(coalesce((SELECT max(usd) FROM v WHERE v.mode=m.mode AND v.profile_id=p.id),0),0) ELSE coalesce((SELECT sum(usd) FROM v WHERE v.mode=m.mode AND v.profile_id=p.id AND v.country_code=sc.scope),0) END impact_max
 FROM m, (SELECT code scope FROM countries UNION ALL SELECT 'all') sc, profiles p
