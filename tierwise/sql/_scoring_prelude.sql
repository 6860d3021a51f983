-- Shared definitions: resolved weights, per-code factors, subject parameters,
-- weighted rows, member sums and subject totals.
WITH req(Subject, Type) AS (VALUES (1,1),(1,2),(2,1),(3,1),(4,1),(4,2),(4,3),(4,4),(4,5)),
latest AS (
  SELECT Subject, Type, Weight FROM (
    SELECT Subject, Type, Weight,
           row_number() OVER (PARTITION BY Subject, Type ORDER BY Id DESC) AS rn
    FROM weight_config) WHERE rn = 1),
w AS (
  SELECT r.Subject, r.Type,
         CASE WHEN l.Subject IS NULL THEN 0.0 ELSE l.Weight END AS Weight,
         l.Subject IS NOT NULL AS found
  FROM req r LEFT JOIN latest l ON r.Subject = l.Subject AND r.Type = l.Type),
-- activity code, subject, weight key (Subject, Type) or NULL for raw counts, rounded to 10 places
codes(actType, classification, wS, wT, rounded) AS (VALUES
  (0,4,NULL,NULL,false),(1,2,NULL,NULL,false),(2,4,4,5,false),(3,4,4,4,false),(4,4,4,1,false),
  (5,4,4,2,false),(6,4,4,3,false),(7,3,NULL,NULL,false),(8,3,NULL,NULL,false),(9,1,1,1,true),(11,1,1,2,true)),
factors AS (
  SELECT c.actType, c.classification, c.rounded,
         CASE WHEN c.wT IS NULL THEN 1.0 ELSE w.Weight END AS factor
  FROM codes c LEFT JOIN w ON w.Subject = c.wS AND w.Type = c.wT),
-- subject, scale, post-weight key
subj(classification, scale, pS, pT) AS (VALUES
  (1, 10000000.0, NULL, NULL), (2, 1000000.0, 2, 1), (3, 1000000.0, 3, 1), (4, 10000000.0, NULL, NULL)),
-- weight keys each subject uses
uses(classification, uS, uT) AS (VALUES (1,1,1),(1,1,2),(2,2,1),(3,3,1),(4,4,1),(4,4,2),(4,4,3),(4,4,4),(4,4,5)),
nullw AS (
  SELECT u.classification, bool_or(w.Weight IS NULL) AS null_weight
  FROM uses u JOIN w ON w.Subject = u.uS AND w.Type = u.uT GROUP BY u.classification),
params AS (
  SELECT s.classification, s.scale,
         CASE WHEN s.pT IS NULL THEN 1.0 ELSE pw.Weight END AS post,
         coalesce(n.null_weight, false) AS null_weight
  FROM subj s LEFT JOIN w pw ON pw.Subject = s.pS AND pw.Type = s.pT
  LEFT JOIN nullw n ON n.classification = s.classification),
weighted AS (
  SELECT a.name, a.vipId, a.brandId, a.copId, a.actType, a."count", a.statDate, a.loadTime,
         f.classification,
         CASE WHEN f.rounded THEN round(CAST(a."count" AS DOUBLE) * f.factor, 10)
              ELSE CAST(a."count" AS DOUBLE) * f.factor END AS value
  FROM member_activity a JOIN factors f ON a.actType = f.actType
  WHERE a."count" IS NOT NULL),
members AS (
  SELECT classification, name, vipId, brandId, copId, sum(value) AS freq
  FROM weighted GROUP BY classification, name, vipId, brandId, copId),
totals AS (
  SELECT classification,
         CASE WHEN count(*) FILTER (WHERE value IS NULL) > 0 THEN NULL ELSE sum(value) END AS total,
         count(*) AS rows
  FROM weighted GROUP BY classification),
scores AS (
  SELECT m.name, m.vipId, m.brandId, m.copId, m.classification, m.freq,
         CAST(trunc(((m.freq / t.total) * p.scale) * p.post) AS BIGINT) AS fraction
  FROM members m JOIN totals t ON t.classification = m.classification
  JOIN params p ON p.classification = m.classification
  WHERE t.total IS NOT NULL AND t.total <> 0 AND p.post IS NOT NULL)
