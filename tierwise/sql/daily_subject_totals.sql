SELECT classification, statDate, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (name, vipId, brandId, copId)) AS BIGINT) AS members,
       CASE WHEN count(*) FILTER (WHERE value IS NULL) > 0 THEN NULL ELSE sum(value) END AS value
FROM weighted GROUP BY classification, statDate
