SELECT vipId, list_sort(list(name) FILTER (WHERE name IS NOT NULL)) AS names,
       bool_or(name IS NULL) AS has_null_name, CAST(sum(r) AS BIGINT) AS rows
FROM (SELECT vipId, name, count(*) AS r FROM member_activity WHERE vipId IS NOT NULL GROUP BY vipId, name)
GROUP BY vipId HAVING count(*) >= 2
