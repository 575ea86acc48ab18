SELECT 'stat_id_range' AS rule_name, line_no, form_id, stat_id AS bad_value
FROM form_stats WHERE stat_id < 1 OR stat_id > 6
UNION ALL
SELECT 'slot_value', line_no, form_id, slot
FROM memberships WHERE file_name = 'form_types' AND slot <> 1 AND slot <> 2
