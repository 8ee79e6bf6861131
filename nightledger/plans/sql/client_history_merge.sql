SELECT * EXCLUDE (dimension, card_num, account_num, valid_to, client)
FROM (${incremental_merge})
WHERE dimension = 'clients'
