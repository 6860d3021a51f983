SELECT statDate, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_diff('day', statDate, CAST(loadTime AS DATE)) > 1) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE date_diff('day', statDate, CAST(loadTime AS DATE)) < 0) AS BIGINT) AS early_rows,
       CAST(max(date_diff('day', statDate, CAST(loadTime AS DATE))) AS INTEGER) AS max_delay_days
FROM member_activity GROUP BY statDate
