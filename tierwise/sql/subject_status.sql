SELECT s.classification,
       CASE WHEN t.rows IS NULL THEN 'empty'
            WHEN p.null_weight THEN 'null_weight'
            WHEN t.total = 0 THEN 'zero_total'
            WHEN coalesce(mc.members, 0) < 5 THEN 'too_few_members'
            ELSE 'ok' END AS status,
       CAST(coalesce(mc.members, 0) AS BIGINT) AS members,
       t.total
FROM subj s
LEFT JOIN totals t ON t.classification = s.classification
LEFT JOIN params p ON p.classification = s.classification
LEFT JOIN (SELECT classification, count(*) AS members FROM scores GROUP BY classification) mc
  ON mc.classification = s.classification
