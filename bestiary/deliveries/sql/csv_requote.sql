SELECT file_no, record_no, len(fields)::INTEGER AS field_count,
       IF(len(fields) >= 4, coalesce(fields[4], ''), NULL) AS flavor_text,
       coalesce(array_to_string(list_transform(
           fields, lambda text: '"' || replace(coalesce(text, ''), '"', '""') || '"'), ','), '')
           AS repaired
FROM csv_records WHERE file_name = 'flavor_text' AND record_no > 0
