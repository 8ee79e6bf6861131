-- The days of the inbox that may load.
SELECT file_dt AS day FROM (${drop_day_gate}) WHERE folder = 'inbox' AND status = 'admitted'
