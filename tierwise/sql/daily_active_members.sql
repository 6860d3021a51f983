SELECT statDate, CAST(count(DISTINCT (name, vipId, brandId, copId)) AS BIGINT) AS members,
       CAST(count(*) AS BIGINT) AS rows
FROM member_activity GROUP BY statDate
