-- Profiles per catalog status.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: status
SELECT CASE WHEN coalesce(p.kp_segment_id, '') = '' THEN 'non_kp' ELSE coalesce(c.status, 'unknown') END status, count(*) n
FROM profiles p LEFT JOIN segment_catalog c ON c.segment_id = p.kp_segment_id GROUP BY 1
