SELECT form_id, stats[1] AS hp, stats[2] AS attack, stats[3] AS defense, stats[4] AS sp_attack,
       stats[5] AS sp_defense, stats[6] AS speed, total AS base_stat_total, effort_total
FROM stat_sheets WHERE form_id IN (SELECT id FROM first_forms)
