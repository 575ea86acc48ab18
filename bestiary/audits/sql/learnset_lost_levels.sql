SELECT form_id, version_group_id, move_id, learn_method, e.level AS kept_level,
       list(DISTINCT u.level ORDER BY u.level) AS lost_levels
FROM entries e JOIN usable_lines u USING (form_id, version_group_id, move_id, learn_method)
WHERE u.level <> e.level
GROUP BY ALL
