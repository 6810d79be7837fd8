WITH p AS (SELECT run, label::DOUBLE AS label, prediction::DOUBLE AS prediction FROM predictions),
cls AS (SELECT DISTINCT run, label AS c FROM p UNION SELECT DISTINCT run, prediction AS c FROM p WHERE prediction IS NOT NULL),
st AS (
  SELECT cls.run, cls.c,
         count(*) FILTER (WHERE p.label = cls.c) AS support,
         count(*) FILTER (WHERE p.prediction = cls.c) AS predicted,
         count(*) FILTER (WHERE p.label = cls.c AND p.prediction = cls.c) AS hits
  FROM cls JOIN p ON p.run = cls.run GROUP BY cls.run, cls.c),
m AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE hits / predicted END AS prec,
               CASE WHEN support = 0 THEN 0.0 ELSE hits / support END AS rec FROM st),
f AS (SELECT *, CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1 FROM m),
tot AS (SELECT run, count(*) AS n_rows, count(*) FILTER (WHERE label = prediction) AS correct FROM p GROUP BY run),
w AS (SELECT f.run, sum(prec * support) / any_value(tot.n_rows) AS wp, sum(rec * support) / any_value(tot.n_rows) AS wr,
             sum(f1 * support) / any_value(tot.n_rows) AS wf, avg(prec) AS mp, avg(rec) AS mr, avg(f1) AS mf
      FROM f JOIN tot USING (run) GROUP BY f.run)
SELECT run, 'class' AS entry, c AS class, prec AS precision, rec AS recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT run, 'accuracy', NULL, NULL, NULL, correct / n_rows, n_rows::BIGINT FROM tot
UNION ALL SELECT w.run, 'macro avg', NULL, mp, mr, mf, n_rows::BIGINT FROM w JOIN tot USING (run)
UNION ALL SELECT w.run, 'weighted avg', NULL, wp, wr, wf, n_rows::BIGINT FROM w JOIN tot USING (run)
