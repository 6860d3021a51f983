SELECT name, vipId, brandId, copId, actType, statDate, CAST(sum("count") AS BIGINT) AS "count",
       CAST(count(*) AS BIGINT) AS rows
FROM member_activity WHERE "count" IS NOT NULL
GROUP BY name, vipId, brandId, copId, actType, statDate
