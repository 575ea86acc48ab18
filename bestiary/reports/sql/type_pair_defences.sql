SELECT low_type_id, high_type_id, count(DISTINCT form_id) AS form_count,
       (count(DISTINCT attack_type_id) FILTER (damage_percent > 100))::INTEGER AS weaknesses,
       (count(DISTINCT attack_type_id)
           FILTER (damage_percent > 0 AND damage_percent < 100))::INTEGER AS resistances,
       (count(DISTINCT attack_type_id) FILTER (damage_percent = 0))::INTEGER AS immunities
FROM matchups GROUP BY ALL
