, m AS (
    SELECT (SELECT count(*) FILTER (WHERE od_m1) + count(*) FILTER (WHERE od_m2) + count(*) FILTER (WHERE od_m3) + count(*) FILTER (WHERE od_m4)
                 + count(*) FILTER (WHERE od_m5) + count(*) FILTER (WHERE od_m6) + count(*) FILTER (WHERE od_m7) + count(*) FILTER (WHERE od_m8) FROM od_m) AS om,
           (SELECT count(*) FILTER (WHERE pr_m1) + count(*) FILTER (WHERE pr_m2) + count(*) FILTER (WHERE pr_m3) + count(*) FILTER (WHERE pr_m4)
                 + count(*) FILTER (WHERE pr_m5) + count(*) FILTER (WHERE pr_m6) + count(*) FILTER (WHERE pr_m7) + count(*) FILTER (WHERE pr_m8)
                 + count(*) FILTER (WHERE pr_m9) FROM pr_m) AS pm
),
issues AS (
    SELECT 1 AS k, 'Date columns stored as text(need conversion)' AS issue
    UNION ALL SELECT 2, 'Missing values in orders: ' || CAST(om AS VARCHAR) || ' cells' FROM m WHERE om > 0
    UNION ALL SELECT 3, 'Missing values in products: ' || CAST(pm AS VARCHAR) || ' cells' FROM m WHERE pm > 0
)
SELECT (row_number() OVER (ORDER BY k))::INTEGER AS issue_no, issue FROM issues
