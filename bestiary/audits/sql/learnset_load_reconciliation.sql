SELECT version_group_id, count(*) AS rows_read,
       count(*) FILTER (outcome = 1) AS unknown_method,
       count(*) FILTER (outcome = 2) AS unknown_form,
       count(*) FILTER (outcome = 3) AS unknown_move,
       count(*) FILTER (outcome = 4) AS rejected,
       count(*) FILTER (outcome = 5) - count(DISTINCT entry) FILTER (outcome = 5) AS repeated,
       count(DISTINCT entry) FILTER (outcome = 5) AS loaded
FROM (
    SELECT version_group_id, (form_id, move_id, w.identifier) AS entry,
           CASE WHEN w.id IS NULL THEN 1 WHEN f.id IS NULL THEN 2 WHEN m.id IS NULL THEN 3
                WHEN version_group_id IS NULL OR w.identifier IS NULL THEN 4 ELSE 5 END AS outcome
    FROM learnsets
    LEFT JOIN first_methods w ON w.id = method_id
    LEFT JOIN first_forms f ON f.id = form_id
    LEFT JOIN first_moves m ON m.id = move_id
)
GROUP BY version_group_id
