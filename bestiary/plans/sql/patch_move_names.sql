SELECT id, identifier, name, move_id IS NOT NULL AS matched
FROM first_moves LEFT JOIN first_move_names ON move_id = id
