SELECT DISTINCT card_num, trans_date, trans_id FROM (${success_verdicts}) WHERE multi_city_hit
