SELECT longs[1] AS form_id, ints[2] AS stat_id, IF(s.line_no IS NULL, 'added', 'changed') AS change,
       s.base_stat AS old_base_stat, ints[3] AS new_base_stat,
       s.effort AS old_effort, ints[4] AS new_effort, file_no
FROM (
    SELECT * FROM accepted_records
    WHERE file_name = 'form_stats' AND longs[1] IS NOT NULL AND ints[2] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY longs[1], ints[2] ORDER BY file_no DESC, record_no) = 1
)
LEFT JOIN first_stats s ON s.form_id = longs[1] AND s.stat_id = ints[2]
WHERE s.line_no IS NULL OR s.base_stat IS DISTINCT FROM ints[3] OR s.effort IS DISTINCT FROM ints[4]
