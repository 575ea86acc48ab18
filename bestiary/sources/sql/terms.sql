-- Definitions shared by the SQL twins. first_<source> holds the first row of each key.
WITH
first_lookups AS (
    SELECT * FROM lookups WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, id ORDER BY line_no) = 1
),
first_generations AS (SELECT * FROM first_lookups WHERE file_name = 'generations'),
first_types AS (SELECT * FROM first_lookups WHERE file_name = 'types'),
first_abilities AS (SELECT * FROM first_lookups WHERE file_name = 'abilities'),
first_egg_groups AS (SELECT * FROM first_lookups WHERE file_name = 'egg_groups'),
first_methods AS (SELECT * FROM first_lookups WHERE file_name = 'move_methods'),
first_prose AS (
    SELECT * FROM lookups WHERE file_name = 'ability_prose' AND language_id = 9
    QUALIFY row_number() OVER (PARTITION BY ability_id ORDER BY line_no) = 1
),
first_efficacy AS (
    SELECT * FROM type_efficacy
    WHERE damage_type_id IN (SELECT id FROM first_types)
      AND target_type_id IN (SELECT id FROM first_types)
    QUALIFY row_number() OVER (PARTITION BY damage_type_id, target_type_id ORDER BY line_no) = 1
),
first_species AS (
    SELECT * FROM species WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
),
first_forms AS (
    SELECT * FROM forms WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
),
first_moves AS (
    SELECT * FROM moves WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
),
first_evolutions AS (
    SELECT * FROM evolutions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
),
first_stats AS (
    SELECT * FROM form_stats WHERE form_id IS NOT NULL AND stat_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY form_id, stat_id ORDER BY line_no) = 1
),
first_slots AS (
    SELECT * FROM memberships WHERE form_id IS NOT NULL AND slot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, form_id, slot ORDER BY line_no) = 1
),
first_form_types AS (SELECT * FROM first_slots WHERE file_name = 'form_types'),
first_form_abilities AS (SELECT * FROM first_slots WHERE file_name = 'form_abilities'),
first_genera AS (
    SELECT species_id, genus FROM local_texts
    WHERE file_name = 'species_names' AND language_id = 9 AND genus <> ''
    QUALIFY row_number() OVER (PARTITION BY species_id ORDER BY line_no) = 1
),
first_move_names AS (
    SELECT move_id, name FROM local_texts WHERE file_name = 'move_names' AND language_id = 9
    QUALIFY row_number() OVER (PARTITION BY move_id ORDER BY line_no) = 1
),
descriptions AS (
    SELECT species_id, version_id,
           regexp_replace(coalesce(flavor_text, ''), '[\f\r\n]+', ' ', 'g') AS flavor_text
    FROM local_texts
    WHERE file_name = 'flavor_text' AND language_id = 9 AND version_id IS NOT NULL
      AND species_id IN (SELECT id FROM first_species)
    QUALIFY row_number() OVER (PARTITION BY species_id, version_id ORDER BY line_no) = 1
),
damage_classes (damage_class_id, damage_class) AS (
    VALUES (1, 'status'), (2, 'physical'), (3, 'special')
),

-- Every filled cell that holds a number as text. Its number is null if the text is malformed.
number_cells AS (
    SELECT *,
           CASE WHEN ends_with(column_name, 'item_id')
                  OR column_name IN ('habitat_id', 'known_move_id', 'trade_species_id')
                THEN try_cast(digits AS BIGINT) ELSE try_cast(digits AS INTEGER) END AS number
    FROM (
        SELECT *, regexp_extract(raw_value, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS digits
        FROM (
            SELECT 'species' AS source_name, line_no, habitat_id, conquest_order FROM species
            UNION ALL BY NAME
            SELECT 'forms' AS source_name, line_no, base_experience FROM forms
            UNION ALL BY NAME
            SELECT 'moves' AS source_name, line_no, power, pp, accuracy, effect_chance,
                   contest_type_id, contest_effect_id, super_contest_effect_id
            FROM moves
            UNION ALL BY NAME
            SELECT 'evolutions' AS source_name, line_no, trigger_item_id, held_item_id,
                   known_move_id, trade_species_id, COLUMNS('^minimum_'), relative_physical_stats
            FROM evolutions
        ) UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_name, line_no))))
        WHERE raw_value <> ''
    )
),
-- The same per row: n['power'] is the number in its column power.
numbers AS (
    SELECT source_name, line_no, map(list(column_name), list(number)) AS n,
           bool_or(number IS NULL) AS malformed
    FROM number_cells GROUP BY ALL
),
typed_species AS (
    SELECT s.*, n, malformed FROM first_species s
    LEFT JOIN numbers x ON x.source_name = 'species' AND x.line_no = s.line_no
),
typed_forms AS (
    SELECT f.*, n, malformed FROM first_forms f
    LEFT JOIN numbers x ON x.source_name = 'forms' AND x.line_no = f.line_no
),
typed_moves AS (
    SELECT m.*, n, malformed, damage_class FROM first_moves m
    LEFT JOIN numbers x ON x.source_name = 'moves' AND x.line_no = m.line_no
    LEFT JOIN damage_classes USING (damage_class_id)
),
named_species AS (
    SELECT s.*,
           (SELECT identifier FROM first_lookups WHERE file_name = 'colors' AND id = s.color_id) AS color,
           (SELECT identifier FROM first_lookups WHERE file_name = 'shapes' AND id = s.shape_id) AS shape,
           (SELECT identifier FROM first_lookups
            WHERE file_name = 'habitats' AND id = s.n['habitat_id']) AS habitat,
           (SELECT identifier FROM first_lookups
            WHERE file_name = 'growth_rates' AND id = s.growth_rate_id) AS growth_rate
    FROM typed_species s
),
named_evolutions AS (
    SELECT e.*, n, malformed,
           (SELECT identifier FROM first_lookups
            WHERE file_name = 'evolution_triggers' AND id = e.evolution_trigger_id) AS evolution_trigger,
           (SELECT identifier FROM first_lookups
            WHERE file_name = 'items' AND id = n['trigger_item_id']) AS trigger_item,
           (SELECT identifier FROM first_lookups
            WHERE file_name = 'items' AND id = n['held_item_id']) AS held_item
    FROM first_evolutions e
    LEFT JOIN numbers x ON x.source_name = 'evolutions' AND x.line_no = e.line_no
),

stat_sheets AS (
    SELECT form_id,
           map(list(stat_id), list(base_stat)) AS stats,
           map(list(stat_id), list(effort)) AS efforts,
           sum(base_stat)::BIGINT AS total,
           sum(effort)::BIGINT AS effort_total,
           count(base_stat) AS filled
    FROM first_stats WHERE stat_id BETWEEN 1 AND 6 GROUP BY form_id
),
type_slots AS (
    SELECT s.form_id, s.slot, s.type_id, t.identifier AS type_name
    FROM first_form_types s JOIN first_types t ON t.id = s.type_id
    WHERE s.slot IN (1, 2) AND s.form_id IN (SELECT id FROM first_forms)
),
matchups AS (
    SELECT d.form_id, a.id AS attack_type_id,
           min(d.type_id) AS low_type_id, max(d.type_id) AS high_type_id,
           product(coalesce(e.damage_factor, 100)) / IF(count(*) = 2, 100, 1) AS damage_percent
    FROM (SELECT DISTINCT form_id, type_id FROM type_slots) d
    JOIN first_types a ON true
    LEFT JOIN first_efficacy e ON e.damage_type_id = a.id AND e.target_type_id = d.type_id
    GROUP BY ALL
),
group_members AS (
    SELECT DISTINCT m.species_id, m.egg_group_id, g.identifier AS egg_group
    FROM memberships m JOIN first_egg_groups g ON g.id = m.egg_group_id
    WHERE m.file_name = 'species_egg_groups' AND m.species_id IN (SELECT id FROM first_species)
),
pictures AS (
    SELECT f.id AS form_id,
           front.content AS front_default, shiny.content AS front_shiny, back.content AS back_default,
           'https://assets.example/sprites/other/official-artwork/' || f.id || '.png'
               AS official_artwork_url,
           greatest(front.landed_at, shiny.landed_at, back.landed_at) AS last_landed_at
    FROM first_forms f
    LEFT JOIN sprite_files front ON front.path = f.id || '.png' AND front.content <> ''
    LEFT JOIN sprite_files shiny ON shiny.path = 'shiny/' || f.id || '.png' AND shiny.content <> ''
    LEFT JOIN sprite_files back ON back.path = 'back/' || f.id || '.png' AND back.content <> ''
),
overview AS (
    SELECT f.id, f.identifier AS name, f.height, f.weight,
           f.n['base_experience']::INTEGER AS base_experience,
           color, shape, habitat, genus, gender_rate, capture_rate, base_happiness,
           is_baby <> 0 AS is_baby, hatch_counter, growth_rate,
           is_legendary <> 0 AS is_legendary, is_mythical <> 0 AS is_mythical,
           evolves_from_species_id, evolution_chain_id, g.identifier AS generation,
           (SELECT identifier FROM first_lookups
            WHERE file_name = 'regions' AND id = g.main_region_id) AS region,
           (SELECT type_name FROM type_slots WHERE form_id = f.id AND slot = 1) AS type1,
           (SELECT type_name FROM type_slots WHERE form_id = f.id AND slot = 2) AS type2,
           stats[1] AS hp, stats[2] AS attack, stats[3] AS defense,
           stats[4] AS sp_attack, stats[5] AS sp_defense, stats[6] AS speed,
           total AS base_stat_total,
           efforts[1] AS ev_hp, efforts[2] AS ev_attack, efforts[3] AS ev_defense,
           efforts[4] AS ev_sp_attack, efforts[5] AS ev_sp_defense, efforts[6] AS ev_speed,
           front_default, official_artwork_url
    FROM typed_forms f
    JOIN named_species s ON s.id = f.species_id
    JOIN pictures p ON p.form_id = f.id
    LEFT JOIN first_genera n ON n.species_id = s.id
    LEFT JOIN first_generations g ON g.id = s.generation_id
    LEFT JOIN stat_sheets t ON t.form_id = f.id
),

-- Learnset rows that a load can use, and the first of each key among them.
usable_lines AS (
    SELECT form_id, version_group_id, move_id, m.identifier AS learn_method,
           coalesce(level, 0) AS level, l.line_no
    FROM learnsets l JOIN first_methods m ON m.id = l.method_id
    WHERE form_id IN (SELECT id FROM first_forms) AND move_id IN (SELECT id FROM first_moves)
      AND version_group_id IS NOT NULL AND m.identifier IS NOT NULL
),
entries AS (
    SELECT * FROM usable_lines
    QUALIFY row_number() OVER (
        PARTITION BY form_id, version_group_id, move_id, learn_method ORDER BY line_no) = 1
),
species_entries AS (
    SELECT e.*, f.species_id FROM entries e JOIN first_forms f ON f.id = e.form_id
    WHERE f.species_id IN (SELECT id FROM first_species)
),
-- Each species with itself at distance 0 and with everything above it.
lineages AS (
    WITH RECURSIVE walk AS (
        SELECT id AS species_id, id AS ancestor_id, evolves_from_species_id AS parent,
               0 AS distance, [id] AS seen
        FROM first_species
        UNION ALL
        SELECT w.species_id, s.id, s.evolves_from_species_id, w.distance + 1, w.seen || [s.id]
        FROM walk w JOIN first_species s ON s.id = w.parent
        WHERE NOT list_contains(w.seen, s.id)
    )
    SELECT * EXCLUDE (seen) FROM walk
),

-- The delivered files cut into fields, each with the comma or line ending that follows it.
csv_tokens AS (
    SELECT file_no, file_name, token_no,
           regexp_extract(token, '(?s)^(?:(")((?:[^"]|"")*)("?))?([^,\r\n]*)(.*)$',
                          ['opening', 'inside', 'closing', 'plain', 'ending']) AS part
    FROM (
        SELECT file_no, file_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
        FROM (
            SELECT *, list_filter(
                regexp_extract_all(content, '(?:"(?:[^"]|"")*"?)?[^,\r\n]*(?:,|\r\n|\r|\n|$)'),
                lambda token: token <> '') AS tokens
            FROM csv_files
        )
    )
),
csv_records AS (
    SELECT file_no, file_name, record_no::INTEGER AS record_no, open_quote,
           CASE WHEN dangling THEN list_append(found, NULL)
                WHEN len(found) = 1 AND found[1] IS NULL THEN []
                ELSE found END AS fields,
           list_transform(fields, lambda text: try_cast(
               regexp_extract(text, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS BIGINT)) AS longs,
           list_transform(longs, lambda number: try_cast(number AS INTEGER)) AS ints
    FROM (
        SELECT file_no, file_name, record_no,
               list(CASE WHEN part.opening = '"' THEN replace(part.inside, '""', '"') || part.plain
                         ELSE nullif(part.plain, '') END ORDER BY token_no) AS found,
               bool_and(part.ending = ',') AS dangling,
               bool_or(part.opening <> part.closing) AS open_quote
        FROM (
            SELECT *, count(*) FILTER (part.ending <> ',') OVER (
                PARTITION BY file_no ORDER BY token_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
            FROM csv_tokens
        )
        GROUP BY ALL
    )
),
-- The files that are read strictly by position: their records, and those of the accepted ones.
positional_records AS (
    SELECT r.*,
           record_no > 0 AND len(fields) <> width AS bad_width,
           record_no > 0 AND list_bool_or(list_transform(bits, lambda b, i:
               fields[i] IS NOT NULL AND IF(b = 64, longs[i], ints[i]) IS NULL)) AS bad_number
    FROM csv_records r
    JOIN (
        VALUES ('form_stats', 4, [64, 32, 32, 32]),
               ('form_types', 3, [64, 64, 32]),
               ('learnsets', 7, [64, 32, 64, 64, 32])
    ) layouts (file_name, width, bits) USING (file_name)
),
accepted_records AS (
    SELECT * FROM positional_records
    WHERE record_no > 0 AND file_no NOT IN (
        SELECT file_no FROM positional_records WHERE open_quote OR bad_width OR bad_number)
)
