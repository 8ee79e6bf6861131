-- Ordered pairs of clients that have held one passport or one phone.
SELECT a.client_id AS client_a, b.client_id AS client_b
FROM client_hist a JOIN client_hist b ON a.passport_num = b.passport_num
WHERE a.passport_num <> '' AND a.client_id <> b.client_id
UNION
SELECT a.client_id, b.client_id
FROM client_hist a JOIN client_hist b ON a.phone = b.phone
WHERE a.phone <> '' AND a.client_id <> b.client_id
