-- Display name, catalog status and membership per profile.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: id
SELECT p.id, coalesce(nullif(c.display_name,''), nullif(p.display_name,''), p.id) display_name,
 CASE WHEN coalesce(p.kp_segment_id,'')='' THEN 'non_kp' ELSE coalesce(c.status,'unknown') END status, coalesce(p.kp_segment_id,'')<>'' AND c.status IS NOT NULL in_catalog
 FROM profiles p LEFT JOIN segment_catalog c ON c.segment_id=p.kp_segment_id
