SELECT run, count(*) FILTER (WHERE prediction = label)::BIGINT AS correct, count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE prediction = label)) / count(*) AS accuracy
FROM predictions GROUP BY run
