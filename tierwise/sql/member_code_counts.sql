SELECT name, vipId, brandId, copId, actType, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum("count") AS BIGINT) AS total_count, min(statDate) AS first_day, max(statDate) AS last_day
FROM member_activity GROUP BY name, vipId, brandId, copId, actType
