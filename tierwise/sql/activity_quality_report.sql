WITH d AS (
  SELECT name, vipId, brandId, copId, actType, "count", statDate, loadTime, count(*) AS c
  FROM member_activity GROUP BY ALL),
s AS (
  SELECT sum(c) AS all_rows, sum(c) - count(*) AS repeated_rows,
    sum(c) FILTER (WHERE name IS NULL) AS null_name,
    sum(c) FILTER (WHERE vipId IS NULL) AS null_vip_id,
    sum(c) FILTER (WHERE brandId IS NULL) AS null_brand_id,
    sum(c) FILTER (WHERE copId IS NULL) AS null_cop_id,
    sum(c) FILTER (WHERE actType IS NULL) AS null_act_type,
    sum(c) FILTER (WHERE "count" IS NULL) AS null_count,
    sum(c) FILTER (WHERE "count" < 0) AS negative_count,
    sum(c) FILTER (WHERE actType < 0 OR actType > 11) AS unknown_code,
    sum(c) FILTER (WHERE actType = 10) AS unmapped_code,
    sum(c) FILTER (WHERE brandId IS NOT NULL AND brandId NOT IN (SELECT brandId FROM brand_shards)) AS unlisted_brand,
    sum(c) FILTER (WHERE date_diff('day', statDate, CAST(loadTime AS DATE)) > 1) AS late_load,
    sum(c) FILTER (WHERE loadTime < CAST(statDate AS TIMESTAMP)) AS early_load
  FROM d)
SELECT "check", CAST(coalesce(rows, 0) AS BIGINT) AS rows FROM s
UNPIVOT (rows FOR "check" IN (all_rows, repeated_rows, null_name, null_vip_id, null_brand_id, null_cop_id,
  null_act_type, null_count, negative_count, unknown_code, unmapped_code, unlisted_brand, late_load, early_load))
