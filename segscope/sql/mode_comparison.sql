-- All-country impact and feasibility of each profile under each mode.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: profile_id,mode
WITH c AS (SELECT profile_id, sum(CAST(coalesce(sites_nominal,0) AS DOUBLE)*coalesce(impl_addressable_pct,0)/100*coalesce(impl_avg_ticket_usd,0)) i, sum(CAST(coalesce(sites_nominal,0) AS DOUBLE)*coalesce(sub_addressable_pct,0)/100*coalesce(sub_arpu_monthly_usd,0)*36) s FROM (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn=1) GROUP BY 1),
 md AS (SELECT * FROM (VALUES ('full'),('implementation_only'),('subscription_only')) t(mode)),
 r AS (SELECT * FROM (SELECT profile_id, country_code, project_type,
 CASE WHEN need_perception BETWEEN 1 AND 7 THEN need_perception END need_perception,
 CASE WHEN hw_gap BETWEEN 1 AND 7 THEN hw_gap END hw_gap,
 CASE WHEN similar_clients_exist BETWEEN 1 AND 7 THEN similar_clients_exist END similar_clients_exist,
 CASE WHEN bms_penetration_effect BETWEEN 1 AND 7 THEN bms_penetration_effect END bms_penetration_effect,
 CASE WHEN sustainment_upside BETWEEN 1 AND 7 THEN sustainment_upside END sustainment_upside
 FROM (SELECT f.*, row_number() OVER (PARTITION BY profile_id, country_code, project_type ORDER BY updated_at DESC, id DESC) rn
 FROM feasibility f WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)
 AND project_type IN ('implementation','subscription')) WHERE rn=1)),
 f AS (SELECT md.mode, r.profile_id, avg(need_perception::DOUBLE) n, avg(hw_gap::DOUBLE) h FROM r JOIN md ON md.mode='full' OR (md.mode='implementation_only' AND project_type='implementation') OR (md.mode='subscription_only' AND project_type='subscription') GROUP BY ALL)
 SELECT p.id profile_id, md.mode, coalesce(CASE md.mode WHEN 'implementation_only' THEN c.i WHEN 'subscription_only' THEN c.s ELSE c.i+c.s END,0) impact_usd,
  CASE WHEN f.n IS NULL AND f.h IS NULL THEN NULL ELSE greatest(1, least(7, (coalesce(0.6*f.n,0)+coalesce(0.4*f.h,0))/((CASE WHEN f.n IS NULL THEN 0 ELSE 0.6 END)+(CASE WHEN f.h IS NULL THEN 0 ELSE 0.4 END)))) END feasibility
 FROM profiles p CROSS JOIN md LEFT JOIN c ON c.profile_id=p.id LEFT JOIN f ON f.profile_id=p.id AND f.mode=md.mode
