SELECT e.delivery_id, count(arrived) = 6 AS complete,
       coalesce(list(e.file_name ORDER BY e.file_name) FILTER (arrived IS NULL), []) AS missing,
       IF(count(arrived) = 6, max(arrived), NULL) AS completed_at
FROM (
    SELECT DISTINCT delivery_id,
           unnest(['evolutions', 'flavor_text', 'form_stats', 'form_types', 'learnsets', 'new_forms'])
               AS file_name
    FROM csv_files
) e
LEFT JOIN (
    SELECT delivery_id, file_name, min(landed_at) AS arrived
    FROM csv_files WHERE content IS NOT NULL GROUP BY ALL
) USING (delivery_id, file_name)
GROUP BY e.delivery_id
