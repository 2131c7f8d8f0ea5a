-- Table sizes that follow from the manifest, and the actual ones.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: table_name
WITH e AS (SELECT (SELECT count(*) FROM profile_docs WHERE listed_pos IS NOT NULL) n, (SELECT count(*) FROM countries) c)
, x AS (SELECT 'profiles' table_name, n expected, (SELECT count(*) FROM profiles) actual FROM e
 UNION ALL SELECT 'country_data', c * n, (SELECT count(*) FROM country_data) FROM e
 UNION ALL SELECT 'feasibility', 2 * c * n, (SELECT count(*) FROM feasibility) FROM e)
SELECT *, expected = actual ok FROM x
