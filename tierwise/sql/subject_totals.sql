SELECT classification, total, CAST(rows AS BIGINT) AS rows FROM totals
