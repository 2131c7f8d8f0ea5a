-- Total sites per profile and its marker size against the largest profile.
-- Written independently of the Spark plan, over views named after the tables.
-- Result key: profile_id
WITH s AS (SELECT p.id profile_id, coalesce(sum(c.sites_nominal),0)::BIGINT sites FROM profiles p LEFT JOIN (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY profile_id, country_code ORDER BY updated_at DESC, id DESC) rn
 FROM country_data c WHERE country_code IN (SELECT code FROM countries) AND profile_id IN (SELECT id FROM profiles)) WHERE rn=1) c ON c.profile_id=p.id GROUP BY p.id)
 SELECT profile_id, sites, 4+14*sqrt(greatest(sites/greatest((SELECT max(sites) FROM s),1),0)) size FROM s
