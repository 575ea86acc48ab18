WITH
headers AS (
    SELECT file_no, fields AS header FROM csv_records
    WHERE file_name = 'new_forms' AND record_no = 0
      AND list_has_all(fields, ['id', 'identifier'])
      AND list_has_all(['id', 'identifier', 'species_id', 'height', 'is_default'], fields)
      AND list_unique(fields) = len(fields)
),
typed AS (
    SELECT file_no, record_no,
           longs[list_position(header, 'id')] AS id,
           fields[list_position(header, 'identifier')] AS identifier,
           longs[list_position(header, 'species_id')] AS species_id,
           ints[list_position(header, 'height')] AS height,
           IF(list_contains(header, 'is_default'), ints[list_position(header, 'is_default')] <> 0, true)
               AS is_default,
           open_quote OR len(fields) <> len(header)
               OR id IS NULL OR identifier IS NULL OR is_default IS NULL
               OR (species_id IS NULL AND fields[list_position(header, 'species_id')] IS NOT NULL)
               OR (height IS NULL AND fields[list_position(header, 'height')] IS NOT NULL) AS bad
    FROM csv_records JOIN headers USING (file_no)
    WHERE record_no > 0
)
SELECT * EXCLUDE (bad) FROM typed WHERE file_no NOT IN (SELECT file_no FROM typed WHERE bad)
