WITH active AS (
    SELECT DISTINCT name, vipId, brandId, copId, CAST(date_trunc('month', statDate) AS DATE) AS month
    FROM member_activity
), first_month AS (
    SELECT *, min(month) OVER (PARTITION BY name, vipId, brandId, copId) AS cohort FROM active
), counts AS (
    SELECT cohort, month, count(*) AS members FROM first_month GROUP BY ALL
)
SELECT cohort, month, members, max(members) FILTER (month = cohort) OVER (PARTITION BY cohort) AS cohort_members
FROM counts
