SELECT file_no, f.file_name,
       CASE WHEN any_value(content) IS NULL THEN 'failed'
            WHEN bool_or(open_quote) THEN 'open_quote'
            WHEN bool_or(bad_width) THEN 'bad_width'
            WHEN bool_or(bad_number) THEN 'bad_number'
            ELSE 'accepted' END AS verdict,
       IF(verdict = 'failed', NULL, count(*) FILTER (record_no > 0))::INTEGER AS record_count,
       CASE verdict WHEN 'bad_width' THEN min(record_no) FILTER (bad_width)
                    WHEN 'bad_number' THEN min(record_no) FILTER (bad_number) END AS first_bad_record
FROM csv_files f LEFT JOIN positional_records USING (file_no)
WHERE f.file_name IN ('form_stats', 'form_types', 'learnsets')
GROUP BY file_no, f.file_name
