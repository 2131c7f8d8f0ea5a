-- Row counts of the model tables.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: table_name
SELECT 'profiles' table_name, count(*) n FROM profiles UNION ALL SELECT 'country_data', count(*) FROM country_data UNION ALL SELECT 'feasibility', count(*) FROM feasibility UNION ALL SELECT 'feasibility_descriptions', count(*) FROM feasibility_descriptions
