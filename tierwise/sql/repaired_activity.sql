WITH ranked AS (
    SELECT vipId, name, row_number() OVER (PARTITION BY vipId ORDER BY loadTime DESC, name) AS place
    FROM member_activity
    WHERE vipId IS NOT NULL AND name IS NOT NULL
)
SELECT DISTINCT CASE WHEN a.vipId IS NULL THEN a.name ELSE r.name END AS name,
       a.vipId, a.brandId, a.copId, a.actType, a."count", a.statDate, a.loadTime
FROM member_activity a LEFT JOIN ranked r ON r.vipId = a.vipId AND r.place = 1
