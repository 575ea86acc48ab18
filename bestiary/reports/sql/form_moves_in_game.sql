SELECT (row_number() OVER (ORDER BY learn_method, level, move_id))::INTEGER AS position,
       move_id, name, damage_class, n['power']::INTEGER AS power, n['pp']::INTEGER AS pp,
       learn_method, level
FROM entries
JOIN typed_moves ON id = move_id
LEFT JOIN first_move_names USING (move_id)
WHERE form_id = 1 AND version_group_id = 25
