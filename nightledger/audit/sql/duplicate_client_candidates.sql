WITH named AS (
    SELECT client_id, date_of_birth, passport_num,
        lower(rtrim(format('{} {} {}', last_name, ifnull(first_name, ''),
            ifnull(patronymic, '')), ' ')) AS name
    FROM (${source_rows})
    WHERE client_id IS NOT NULL AND last_name IS NOT NULL
),
compared AS (
    -- levenshtein() counts bytes, so each pair is first spelled with one byte for each letter.
    SELECT a.client_id AS client_a, b.client_id AS client_b,
        (a.passport_num = b.passport_num) IS TRUE AS same_passport,
        array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '')
            AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(a.name, letters, bytes), translate(b.name, letters, bytes)) AS edits
    FROM named a
    JOIN named b ON a.date_of_birth = b.date_of_birth AND a.client_id < b.client_id
)
SELECT client_a, client_b, min(edits)::INTEGER AS distance, bool_or(same_passport) AS same_passport
FROM compared
WHERE edits <= 2
GROUP BY client_a, client_b
