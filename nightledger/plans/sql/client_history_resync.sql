WITH incoming AS (
    SELECT * REPLACE (TIMESTAMP '2024-04-05 02:30:00' AS start_dt) FROM (${source_states})
)
SELECT * EXCLUDE (dimension, card_num, account_num, valid_to, client)
FROM (${merged_versions})
WHERE dimension = 'clients'
