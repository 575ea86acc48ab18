SELECT type_id,
       (row_number() OVER (PARTITION BY type_id ORDER BY base_stat_total DESC, form_id))::INTEGER
           AS position,
       type_name, form_id, name, base_stat_total
FROM (SELECT DISTINCT form_id, type_id, type_name FROM type_slots) JOIN overview ON id = form_id
WHERE base_stat_total IS NOT NULL
QUALIFY position <= 10
