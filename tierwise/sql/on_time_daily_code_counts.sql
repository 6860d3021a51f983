SELECT statDate, actType, CAST(count(*) AS BIGINT) AS rows, CAST(sum("count") AS BIGINT) AS total_count
FROM member_activity
WHERE loadTime < CAST(statDate + INTERVAL 3 DAY AS TIMESTAMP)
GROUP BY statDate, actType
