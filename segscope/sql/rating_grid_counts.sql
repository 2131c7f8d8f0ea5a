-- Stored rating rows per country and project type.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: country_code,project_type
SELECT country_code, project_type, count(*) n FROM feasibility GROUP BY ALL
