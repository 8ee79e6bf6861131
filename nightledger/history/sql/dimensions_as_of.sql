SELECT * EXCLUDE (entity_key, effective_from, effective_to, deleted_flg), effective_from
FROM (${all_versions})
WHERE deleted_flg = 'N' AND TIMESTAMP '2024-03-15 02:30:00' BETWEEN effective_from AND effective_to
