WITH batches AS (
    SELECT CAST(date_trunc('week', loadTime) AS DATE) AS batch, max(loadTime) AS newest
    FROM member_activity GROUP BY 1
), counts AS (
    SELECT statDate, actType, count(*) AS "rows", CAST(sum("count") AS BIGINT) AS total_count
    FROM member_activity
    WHERE loadTime < CAST(statDate + 3 AS TIMESTAMP)
    GROUP BY statDate, actType
)
SELECT min(b.batch) AS batch, c.statDate, c.actType, c."rows", c.total_count
FROM counts c JOIN batches b ON b.newest >= CAST(c.statDate + 3 AS TIMESTAMP)
GROUP BY c.statDate, c.actType, c."rows", c.total_count
