-- Cramer's V of every text pair, chi-square over all cells including empty ones.
(WITH d AS (SELECT segmento AS x, canal AS y FROM base_clientes WHERE segmento IS NOT NULL AND canal IS NOT NULL),
      xs AS (SELECT x, COUNT(*) AS rt FROM d GROUP BY x),
      ys AS (SELECT y, COUNT(*) AS ct FROM d GROUP BY y),
      o AS (SELECT x, y, COUNT(*) AS c FROM d GROUP BY x, y),
      cells AS (SELECT xs.x, ys.y, rt, ct, COALESCE(o.c, 0) AS c FROM xs CROSS JOIN ys LEFT JOIN o ON o.x = xs.x AND o.y = ys.y),
      tot AS (SELECT COUNT(*) AS n FROM d)
 SELECT 'base_clientes' AS table_name, 'segmento' AS col_a, 'canal' AS col_b, tot.n,
        CASE WHEN LEAST((SELECT COUNT(*) FROM xs), (SELECT COUNT(*) FROM ys)) >= 2 THEN
            sqrt(SUM((c - CAST(rt AS DOUBLE) * ct / tot.n) * (c - CAST(rt AS DOUBLE) * ct / tot.n) / (CAST(rt AS DOUBLE) * ct / tot.n))
                 / (tot.n * (LEAST((SELECT COUNT(*) FROM xs), (SELECT COUNT(*) FROM ys)) - 1))) END AS v
 FROM cells, tot GROUP BY tot.n)
UNION ALL
(WITH d AS (SELECT segmento AS x, descr_flag_patente AS y FROM base_clientes WHERE segmento IS NOT NULL AND descr_flag_patente IS NOT NULL),
      xs AS (SELECT x, COUNT(*) AS rt FROM d GROUP BY x),
      ys AS (SELECT y, COUNT(*) AS ct FROM d GROUP BY y),
      o AS (SELECT x, y, COUNT(*) AS c FROM d GROUP BY x, y),
      cells AS (SELECT xs.x, ys.y, rt, ct, COALESCE(o.c, 0) AS c FROM xs CROSS JOIN ys LEFT JOIN o ON o.x = xs.x AND o.y = ys.y),
      tot AS (SELECT COUNT(*) AS n FROM d)
 SELECT 'base_clientes' AS table_name, 'segmento' AS col_a, 'descr_flag_patente' AS col_b, tot.n,
        CASE WHEN LEAST((SELECT COUNT(*) FROM xs), (SELECT COUNT(*) FROM ys)) >= 2 THEN
            sqrt(SUM((c - CAST(rt AS DOUBLE) * ct / tot.n) * (c - CAST(rt AS DOUBLE) * ct / tot.n) / (CAST(rt AS DOUBLE) * ct / tot.n))
                 / (tot.n * (LEAST((SELECT COUNT(*) FROM xs), (SELECT COUNT(*) FROM ys)) - 1))) END AS v
 FROM cells, tot GROUP BY tot.n)
UNION ALL
(WITH d AS (SELECT canal AS x, descr_flag_patente AS y FROM base_clientes WHERE canal IS NOT NULL AND descr_flag_patente IS NOT NULL),
      xs AS (SELECT x, COUNT(*) AS rt FROM d GROUP BY x),
      ys AS (SELECT y, COUNT(*) AS ct FROM d GROUP BY y),
      o AS (SELECT x, y, COUNT(*) AS c FROM d GROUP BY x, y),
      cells AS (SELECT xs.x, ys.y, rt, ct, COALESCE(o.c, 0) AS c FROM xs CROSS JOIN ys LEFT JOIN o ON o.x = xs.x AND o.y = ys.y),
      tot AS (SELECT COUNT(*) AS n FROM d)
 SELECT 'base_clientes' AS table_name, 'canal' AS col_a, 'descr_flag_patente' AS col_b, tot.n,
        CASE WHEN LEAST((SELECT COUNT(*) FROM xs), (SELECT COUNT(*) FROM ys)) >= 2 THEN
            sqrt(SUM((c - CAST(rt AS DOUBLE) * ct / tot.n) * (c - CAST(rt AS DOUBLE) * ct / tot.n) / (CAST(rt AS DOUBLE) * ct / tot.n))
                 / (tot.n * (LEAST((SELECT COUNT(*) FROM xs), (SELECT COUNT(*) FROM ys)) - 1))) END AS v
 FROM cells, tot GROUP BY tot.n)
