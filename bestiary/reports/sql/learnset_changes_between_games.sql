SELECT form_id, version_group_id, previous_version_group_id,
       len(list_filter(now, lambda id: NOT list_contains(earlier, id))) AS gained,
       len(list_filter(earlier, lambda id: NOT list_contains(now, id))) AS lost,
       len(list_intersect(now, earlier)) AS kept
FROM (
    SELECT *, lag(version_group_id) OVER games AS previous_version_group_id,
           lag(now) OVER games AS earlier
    FROM (SELECT form_id, version_group_id, list(DISTINCT move_id) AS now FROM entries GROUP BY ALL)
    WINDOW games AS (PARTITION BY form_id ORDER BY version_group_id)
)
WHERE previous_version_group_id IS NOT NULL
