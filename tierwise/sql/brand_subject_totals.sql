SELECT x.classification, x.brandId, x.copId, x.members, x.rows, x.value,
       CASE WHEN t.total IS NULL OR t.total = 0 THEN NULL ELSE x.value / t.total END AS share,
       b.brandName, b.shardingId
FROM (
  SELECT classification, brandId, copId,
         CAST(count(DISTINCT (name, vipId, brandId, copId)) AS BIGINT) AS members,
         CAST(count(*) AS BIGINT) AS rows,
         CASE WHEN count(*) FILTER (WHERE value IS NULL) > 0 THEN NULL ELSE sum(value) END AS value
  FROM weighted GROUP BY classification, brandId, copId) x
LEFT JOIN totals t ON t.classification = x.classification
LEFT JOIN brand_shards b ON b.brandId = x.brandId
