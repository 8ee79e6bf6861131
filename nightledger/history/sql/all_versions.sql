-- The four histories in one table.
SELECT 'cards' AS dimension, card_num AS entity_key, * FROM card_hist
UNION ALL BY NAME
SELECT 'accounts' AS dimension, account_num AS entity_key, * FROM account_hist
UNION ALL BY NAME
SELECT 'clients' AS dimension, client_id AS entity_key, * FROM client_hist
UNION ALL BY NAME
SELECT 'terminals' AS dimension, terminal_id AS entity_key, * FROM terminal_hist
