-- Mean ratings per scope and profile, to one decimal.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: scope,profile_id
WITH ratings AS (SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY profile_id, country_code, project_type ORDER BY updated_at DESC, id DESC) rn
 FROM feasibility f WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)
 AND project_type IN ('implementation', 'subscription')) WHERE rn = 1)
SELECT s.scope, profile_id,
 floor(CAST(sum(need_perception) FILTER (need_perception BETWEEN 1 AND 7) * 10 AS DOUBLE) / count(*) FILTER (need_perception BETWEEN 1 AND 7) + 0.5) / 10 need_perception,
 floor(CAST(sum(hw_gap) FILTER (hw_gap BETWEEN 1 AND 7) * 10 AS DOUBLE) / count(*) FILTER (hw_gap BETWEEN 1 AND 7) + 0.5) / 10 hw_gap,
 floor(CAST(sum(similar_clients_exist) FILTER (similar_clients_exist BETWEEN 1 AND 7) * 10 AS DOUBLE) / count(*) FILTER (similar_clients_exist BETWEEN 1 AND 7) + 0.5) / 10 similar_clients_exist,
 floor(CAST(sum(bms_penetration_effect) FILTER (bms_penetration_effect BETWEEN 1 AND 7) * 10 AS DOUBLE) / count(*) FILTER (bms_penetration_effect BETWEEN 1 AND 7) + 0.5) / 10 bms_penetration_effect,
 floor(CAST(sum(sustainment_upside) FILTER (sustainment_upside BETWEEN 1 AND 7) * 10 AS DOUBLE) / count(*) FILTER (sustainment_upside BETWEEN 1 AND 7) + 0.5) / 10 sustainment_upside
FROM ratings r JOIN (SELECT code scope FROM countries UNION ALL SELECT 'all') s ON s.scope IN ('all', r.country_code) GROUP BY ALL
