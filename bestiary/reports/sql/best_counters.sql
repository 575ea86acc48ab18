WITH attacks AS (
    SELECT DISTINCT e.version_group_id, e.form_id, e.move_id, m.type_id AS attack_type_id,
           m.n['power']::HUGEINT * s.base_stat AS strength
    FROM entries e
    JOIN typed_moves m ON m.id = e.move_id
    JOIN first_stats s
      ON s.form_id = e.form_id AND s.stat_id = CASE m.damage_class_id WHEN 2 THEN 2 WHEN 3 THEN 4 END
    WHERE m.n['power'] > 0 AND s.base_stat > 0
), factors AS (
    SELECT DISTINCT low_type_id, high_type_id, attack_type_id,
           coalesce(low.damage_factor, 100)::HUGEINT * coalesce(high.damage_factor, 100) AS factor
    FROM matchups
    LEFT JOIN first_efficacy low
           ON low.damage_type_id = attack_type_id AND low.target_type_id = low_type_id
    LEFT JOIN first_efficacy high
           ON high.damage_type_id = attack_type_id
          AND high.target_type_id = nullif(high_type_id, low_type_id)
), best_moves AS (
    SELECT version_group_id, low_type_id, high_type_id, form_id, move_id, strength * factor AS exact
    FROM attacks JOIN factors USING (attack_type_id)
    WHERE factor > 0
    QUALIFY row_number() OVER (PARTITION BY version_group_id, low_type_id, high_type_id, form_id
                               ORDER BY exact DESC, move_id) = 1
)
SELECT version_group_id, low_type_id, high_type_id,
       (row_number() OVER (PARTITION BY version_group_id, low_type_id, high_type_id
                           ORDER BY exact DESC, form_id))::INTEGER AS position,
       form_id, move_id, exact::VARCHAR::DOUBLE / 10000 AS score
FROM best_moves
QUALIFY position <= 5
