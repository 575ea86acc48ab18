WITH RECURSIVE
links AS (
    SELECT DISTINCT a.egg_group_id AS one, b.egg_group_id AS other
    FROM group_members a JOIN group_members b USING (species_id)
),
linked AS (
    SELECT one, other FROM links
    UNION
    SELECT linked.one, links.other FROM linked JOIN links ON links.one = linked.other
),
networks AS (
    SELECT one AS egg_group_id, min(species_id) AS lowest
    FROM linked JOIN group_members ON egg_group_id = other GROUP BY one
)
SELECT species_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_size
FROM (
    SELECT s.id AS species_id, coalesce(min(lowest), s.id) AS network_id
    FROM first_species s
    LEFT JOIN group_members m ON m.species_id = s.id
    LEFT JOIN networks USING (egg_group_id)
    GROUP BY s.id
)
