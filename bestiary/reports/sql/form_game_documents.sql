WITH placed AS (
    SELECT *,
           row_number() OVER (game ORDER BY learn_method, level, move_id) AS place,
           count(*) OVER game AS entry_count
    FROM entries
    WINDOW game AS (PARTITION BY form_id, version_group_id)
)
SELECT form_id, version_group_id, ((place + 199) // 200)::INTEGER AS page_no,
       f.identifier AS form_name, entry_count,
       list({move_id: move_id, name: name, damage_class: damage_class,
             power: m.n['power']::INTEGER, pp: m.n['pp']::INTEGER,
             learn_method: learn_method, level: level} ORDER BY place) AS moves
FROM placed
JOIN first_forms f ON f.id = form_id
JOIN typed_moves m ON m.id = move_id
LEFT JOIN first_move_names USING (move_id)
GROUP BY ALL
