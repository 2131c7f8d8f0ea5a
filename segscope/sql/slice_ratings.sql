-- The ratings that feed each view.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: scope,mode,profile_id,country_code,project_type
WITH ratings AS (SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY profile_id, country_code, project_type ORDER BY updated_at DESC, id DESC) rn
 FROM feasibility f WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)
 AND project_type IN ('implementation', 'subscription')) WHERE rn = 1)
SELECT s.scope, m.mode, profile_id, country_code, project_type
FROM ratings r JOIN (SELECT code scope FROM countries UNION ALL SELECT 'all') s ON s.scope IN ('all', r.country_code)
JOIN (VALUES ('full', 'implementation'), ('full', 'subscription'), ('implementation_only', 'implementation'), ('subscription_only', 'subscription')) m(mode, kind)
 ON m.kind = r.project_type
