SELECT g.id, r.identifier AS main_region, g.identifier
FROM first_generations g
LEFT JOIN first_lookups r ON r.file_name = 'regions' AND r.id = g.main_region_id
WHERE g.identifier IS NOT NULL
