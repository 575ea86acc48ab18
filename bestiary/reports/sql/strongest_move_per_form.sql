SELECT * FROM (
    SELECT form_id, version_group_id, move_id, identifier AS move_identifier,
           n['power']::INTEGER AS power, list(learn_method ORDER BY learn_method) AS learn_methods
    FROM entries JOIN typed_moves ON id = move_id
    WHERE damage_class_id IN (2, 3) AND n['power'] IS NOT NULL
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY form_id, version_group_id ORDER BY power DESC, move_id) = 1
