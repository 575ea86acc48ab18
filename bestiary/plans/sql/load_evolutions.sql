SELECT id, evolved_species_id, evolution_trigger, n['minimum_level']::INTEGER AS minimum_level,
       trigger_item, held_item, nullif(time_of_day, '') AS time_of_day,
       n['minimum_happiness']::INTEGER AS minimum_happiness,
       n['minimum_beauty']::INTEGER AS minimum_beauty,
       n['minimum_affection']::INTEGER AS minimum_affection,
       n['known_move_id'] AS known_move_id, n['trade_species_id'] AS trade_species_id,
       n['relative_physical_stats']::INTEGER AS relative_physical_stats,
       needs_overworld_rain <> 0 AS needs_overworld_rain, turn_upside_down <> 0 AS turn_upside_down
FROM named_evolutions
WHERE needs_overworld_rain IS NOT NULL AND turn_upside_down IS NOT NULL AND malformed IS NOT TRUE
  AND (evolved_species_id IS NULL OR evolved_species_id IN (SELECT id FROM first_species))
  AND (n['trade_species_id'] IS NULL OR n['trade_species_id'] IN (SELECT id FROM first_species))
  AND (n['known_move_id'] IS NULL OR n['known_move_id'] IN (SELECT id FROM first_moves))
