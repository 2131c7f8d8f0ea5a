-- The newest 20 change requests per profile.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: request_id
SELECT * FROM (SELECT profile_id, request_id, row_number() OVER (PARTITION BY profile_id ORDER BY created_at DESC, request_id DESC)::INT rank FROM patch_requests) WHERE rank<=20
