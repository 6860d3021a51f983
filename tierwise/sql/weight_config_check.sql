WITH req(Subject, Type) AS (VALUES (1,1),(1,2),(2,1),(3,1),(4,1),(4,2),(4,3),(4,4),(4,5)),
present AS (
  SELECT Subject, Type, count(*) AS entries, count(DISTINCT Weight) AS distinct_weights,
         bool_or(Weight IS NULL) AS has_null,
         max_by(Weight, Id) AS winning_weight_any
  FROM weight_config GROUP BY Subject, Type),
winner AS (
  SELECT Subject, Type, Weight AS winning_weight FROM (
    SELECT Subject, Type, Weight, row_number() OVER (PARTITION BY Subject, Type ORDER BY Id DESC) AS rn
    FROM weight_config) WHERE rn = 1),
keys AS (SELECT Subject, Type FROM present UNION SELECT Subject, Type FROM req)
SELECT k.Subject, k.Type,
       CAST(coalesce(p.entries, 0) AS BIGINT) AS entries,
       CAST(coalesce(p.distinct_weights, 0) AS BIGINT) AS distinct_weights,
       coalesce(p.has_null, false) AS has_null,
       r.Subject IS NOT NULL AS required,
       wn.winning_weight,
       CASE WHEN r.Subject IS NOT NULL AND coalesce(p.entries, 0) = 0 THEN 'missing'
            WHEN coalesce(p.entries, 0) > 0 AND wn.winning_weight IS NULL THEN 'null_winner'
            WHEN coalesce(p.distinct_weights, 0) > 1 OR (coalesce(p.has_null, false) AND coalesce(p.distinct_weights, 0) > 0) THEN 'conflicting'
            WHEN r.Subject IS NULL THEN 'unused'
            ELSE 'ok' END AS issue
FROM keys k
LEFT JOIN present p ON p.Subject = k.Subject AND p.Type = k.Type
LEFT JOIN winner wn ON wn.Subject = k.Subject AND wn.Type = k.Type
LEFT JOIN req r ON r.Subject = k.Subject AND r.Type = k.Type
