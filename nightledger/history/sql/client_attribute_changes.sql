WITH fields AS (
    SELECT client_id, effective_from, effective_to,
        unnest(['last_name', 'first_name', 'patronymic', 'date_of_birth', 'passport_num',
            'passport_valid_to', 'phone', 'deleted_flg']) AS attribute,
        unnest([last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num,
            passport_valid_to::VARCHAR, phone, deleted_flg]) AS value
    FROM client_hist
)
SELECT DISTINCT n.client_id, n.effective_from AS changed_at, n.attribute,
    o.value AS old_value, n.value AS new_value
FROM fields n
JOIN fields o ON o.client_id = n.client_id AND o.attribute = n.attribute
    AND o.effective_to = n.effective_from - INTERVAL 1 SECOND
WHERE o.value IS DISTINCT FROM n.value
