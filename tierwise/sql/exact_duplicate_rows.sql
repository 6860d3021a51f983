SELECT name, vipId, brandId, copId, actType, "count", statDate, loadTime, CAST(count(*) AS BIGINT) AS copies
FROM member_activity GROUP BY name, vipId, brandId, copId, actType, "count", statDate, loadTime
HAVING count(*) >= 2
