SELECT * FROM (
  SELECT name, vipId, brandId, copId, actType, "count", statDate, loadTime,
         CASE WHEN actType IS NULL THEN 'null_act_type'
              WHEN actType < 0 OR actType > 11 THEN 'unknown_code'
              WHEN actType = 10 THEN 'unmapped_code'
              WHEN "count" IS NULL THEN 'null_count' END AS reason
  FROM member_activity) WHERE reason IS NOT NULL
