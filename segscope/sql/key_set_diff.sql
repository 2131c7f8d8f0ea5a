-- Listed document ids missing from profiles, and profiles that are not listed.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: id
WITH l AS (SELECT DISTINCT regexp_replace(file_name, '\.yml$', '') id FROM profile_docs WHERE listed_pos IS NOT NULL)
 SELECT id, 'missing' side FROM l WHERE id NOT IN (SELECT id FROM profiles) UNION ALL SELECT id, 'unlisted' FROM profiles WHERE id NOT IN (SELECT id FROM l)
