-- Need and hardware-gap ratings with one column per country.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: profile_id,input_name,project_type
WITH r AS (SELECT * FROM (SELECT profile_id, country_code, project_type,
 CASE WHEN need_perception BETWEEN 1 AND 7 THEN need_perception END need_perception,
 CASE WHEN hw_gap BETWEEN 1 AND 7 THEN hw_gap END hw_gap,
 CASE WHEN similar_clients_exist BETWEEN 1 AND 7 THEN similar_clients_exist END similar_clients_exist,
 CASE WHEN bms_penetration_effect BETWEEN 1 AND 7 THEN bms_penetration_effect END bms_penetration_effect,
 CASE WHEN sustainment_upside BETWEEN 1 AND 7 THEN sustainment_upside END sustainment_upside
 FROM (SELECT f.*, row_number() OVER (PARTITION BY profile_id, country_code, project_type ORDER BY updated_at DESC, id DESC) rn
 FROM feasibility f WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)
 AND project_type IN ('implementation','subscription')) WHERE rn=1)), l AS (SELECT profile_id, country_code, project_type, 'need_perception' input_name, need_perception v FROM r UNION ALL SELECT profile_id, country_code, project_type, 'hw_gap', hw_gap FROM r)
 SELECT profile_id, input_name, project_type, max(v) FILTER (WHERE country_code='CL') "CL", max(v) FILTER (WHERE country_code='MX') "MX", max(v) FILTER (WHERE country_code='US') "US" FROM l GROUP BY ALL
