SELECT CASE grouping(s.generation_id, t.type_id)
           WHEN 0 THEN 'both' WHEN 1 THEN 'generation' WHEN 2 THEN 'type' ELSE 'all' END AS grouped_by,
       s.generation_id, t.type_id, count(*) AS form_count,
       count(*) FILTER (is_legendary <> 0) AS legendary_count,
       min(total) AS min_total, max(total) AS max_total, avg(total) AS mean_total
FROM first_forms f
JOIN first_species s ON s.id = f.species_id
LEFT JOIN first_form_types t ON t.form_id = f.id AND t.slot = 1
LEFT JOIN stat_sheets x ON x.form_id = f.id
GROUP BY CUBE (s.generation_id, t.type_id)
HAVING count(*) > 0
