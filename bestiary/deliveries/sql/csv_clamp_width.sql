SELECT file_no, record_no, f[1] AS id, f[2] AS evolved_species_id, f[3] AS evolution_trigger_id,
       f[4] AS trigger_item_id, f[5] AS minimum_level, f[6] AS gender_id, f[7] AS location_id,
       f[8] AS held_item_id, f[9] AS time_of_day, f[10] AS known_move_id,
       f[11] AS known_move_type_id, f[12] AS minimum_happiness, f[13] AS minimum_beauty,
       f[14] AS minimum_affection, f[15] AS relative_physical_stats, f[16] AS party_species_id,
       f[17] AS party_type_id, f[18] AS trade_species_id, f[19] AS needs_overworld_rain,
       f[20] AS turn_upside_down, (len(f) - 20)::INTEGER AS dropped_fields
FROM (
    SELECT file_no, record_no, list_transform(fields, lambda text: nullif(text, '')) AS f
    FROM csv_records WHERE file_name = 'evolutions' AND record_no > 0
)
QUALIFY min(len(f)) OVER (PARTITION BY file_no) >= 20
