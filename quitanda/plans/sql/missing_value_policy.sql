SELECT table_name, column_name, ordinal::INTEGER AS ordinal, rows_at_turn::BIGINT AS rows_at_turn, missing_at_turn::BIGINT AS missing_at_turn, action, fill_value::DOUBLE AS fill_value
FROM (SELECT * FROM cu_policy UNION ALL SELECT * FROM pr_policy UNION ALL SELECT * FROM od_policy UNION ALL SELECT * FROM li_policy)
