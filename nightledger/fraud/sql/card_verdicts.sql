-- Rules 3 and 4 for each row of `judged`, which the enclosing statement defines together with the
-- columns city_seconds, probing_seconds and seen_through (the last delivery that the row may see).
WITH sightings AS (${located_successes}),
surroundings AS (
    SELECT j.*, (
        SELECT count(DISTINCT s.terminal_city) FROM sightings s
        WHERE s.card_num = j.card_num AND s.load_dt <= j.seen_through
            AND date_diff('second', s.trans_date, j.trans_date) BETWEEN 0 AND j.city_seconds
    ) AS cities, (
        SELECT list({'amt': e.amt, 'failed': e.oper_result IS DISTINCT FROM 'SUCCESS'} ORDER BY
            e.trans_date, e.trans_id NULLS FIRST, e.amt NULLS FIRST, e.oper_result NULLS FIRST)
        FROM card_transactions e
        WHERE e.card_num = j.card_num AND e.load_dt <= j.seen_through
            AND date_diff('second', e.trans_date, j.trans_date) BETWEEN 1 AND j.probing_seconds
    ) AS band
    FROM judged j
)
SELECT * EXCLUDE (cities, band), cities >= 2 AS multi_city_hit,
    (band[-1].failed AND band[-2].failed AND band[-3].failed
        AND (band[-4].amt > band[-3].amt) IS NOT FALSE
        AND (band[-3].amt > band[-2].amt) IS NOT FALSE
        AND (band[-2].amt > band[-1].amt) IS NOT FALSE
        AND least(band[-1].amt, band[-2].amt, band[-3].amt) > amt) IS TRUE AS probing_hit
FROM surroundings
