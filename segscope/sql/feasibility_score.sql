-- Default-weight feasibility per scope and profile, mode full.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: scope,profile_id
WITH r AS (SELECT * FROM (SELECT profile_id, country_code, project_type,
 CASE WHEN need_perception BETWEEN 1 AND 7 THEN need_perception END need_perception,
 CASE WHEN hw_gap BETWEEN 1 AND 7 THEN hw_gap END hw_gap,
 CASE WHEN similar_clients_exist BETWEEN 1 AND 7 THEN similar_clients_exist END similar_clients_exist,
 CASE WHEN bms_penetration_effect BETWEEN 1 AND 7 THEN bms_penetration_effect END bms_penetration_effect,
 CASE WHEN sustainment_upside BETWEEN 1 AND 7 THEN sustainment_upside END sustainment_upside
 FROM (SELECT f.*, row_number() OVER (PARTITION BY profile_id, country_code, project_type ORDER BY updated_at DESC, id DESC) rn
 FROM feasibility f WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)
 AND project_type IN ('implementation','subscription')) WHERE rn=1)), s AS (SELECT *, country_code scope FROM r UNION ALL SELECT *, 'all' FROM r),
 m AS (SELECT scope, profile_id, avg(need_perception::DOUBLE) n, avg(hw_gap::DOUBLE) h FROM s GROUP BY ALL)
 SELECT scope, profile_id, CASE WHEN n IS NULL AND h IS NULL THEN NULL ELSE greatest(1, least(7, (coalesce(0.6*n,0)+coalesce(0.4*h,0))/((CASE WHEN n IS NULL THEN 0 ELSE 0.6 END)+(CASE WHEN h IS NULL THEN 0 ELSE 0.4 END)))) END feasibility FROM m
