-- The owned successes that at least one rule flags.
SELECT * FROM (${transaction_rule_flags})
WHERE passport_hit OR account_hit OR multi_city_hit OR probing_hit
