WITH typed AS (
    SELECT file_no, longs[1] AS form_id, ints[3] AS slot, longs[2] AS type_id
    FROM accepted_records WHERE file_name = 'form_types'
)
SELECT * FROM typed
WHERE file_no NOT IN (
    SELECT file_no FROM typed GROUP BY file_no, form_id, slot
    HAVING count(*) > 1 OR form_id IS NULL OR slot IS NULL OR slot NOT IN (1, 2)
)
