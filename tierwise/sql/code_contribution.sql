SELECT x.classification, x.actType, x.rows, x.raw_count, x.value,
       CASE WHEN t.total IS NULL OR t.total = 0 THEN NULL ELSE x.value / t.total END AS share
FROM (
  SELECT classification, actType, CAST(count(*) AS BIGINT) AS rows,
         CAST(sum("count") AS BIGINT) AS raw_count,
         CASE WHEN count(*) FILTER (WHERE value IS NULL) > 0 THEN NULL ELSE sum(value) END AS value
  FROM weighted GROUP BY classification, actType) x
LEFT JOIN totals t ON t.classification = x.classification
