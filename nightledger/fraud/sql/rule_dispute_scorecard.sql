WITH labelled AS MATERIALIZED (
    SELECT disputed, list_filter([
        CASE WHEN passport_hit THEN 'passport' END, CASE WHEN account_hit THEN 'account' END,
        CASE WHEN multi_city_hit THEN 'multi_city' END, CASE WHEN probing_hit THEN 'probing' END
    ], lambda name: name IS NOT NULL) AS broken
    FROM (${transaction_rule_flags})
    WHERE disputed IS NOT NULL
)
SELECT rule_name, count(broken) AS hits, count(*) FILTER (len(broken) = 1) AS sole_hits,
    count(*) FILTER (disputed) AS disputed_hits,
    disputed_hits / nullif(hits, 0) AS hit_precision,
    disputed_hits / nullif((SELECT count(*) FROM labelled WHERE disputed), 0) AS dispute_recall
FROM unnest(['passport', 'account', 'multi_city', 'probing', 'any']) rules(rule_name)
LEFT JOIN labelled ON list_contains(broken, rule_name) OR (rule_name = 'any' AND len(broken) > 0)
GROUP BY rule_name
