SELECT name, vipId, brandId, copId, actType, "count", statDate, loadTime,
       CAST(date_diff('day', statDate, CAST(loadTime AS DATE)) AS INTEGER) AS delay_days
FROM member_activity
WHERE loadTime >= CAST(statDate + INTERVAL 3 DAY AS TIMESTAMP)
