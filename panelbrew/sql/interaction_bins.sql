-- 10 x 10 bin counts of every measure pair over rows where both are finite, empty cells included.
(WITH d AS (SELECT CAST(indice_gse AS DOUBLE) AS x, CAST(n_habitantes AS DOUBLE) AS y FROM info_distritos WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_x, 'n_habitantes' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(indice_gse AS DOUBLE) AS x, CAST(n_ptos_interes AS DOUBLE) AS y FROM info_distritos WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_x, 'n_ptos_interes' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(indice_gse AS DOUBLE) AS x, CAST(superficie_km2 AS DOUBLE) AS y FROM info_distritos WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_x, 'superficie_km2' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(n_habitantes AS DOUBLE) AS x, CAST(n_ptos_interes AS DOUBLE) AS y FROM info_distritos WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col_x, 'n_ptos_interes' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(n_habitantes AS DOUBLE) AS x, CAST(superficie_km2 AS DOUBLE) AS y FROM info_distritos WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col_x, 'superficie_km2' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(n_ptos_interes AS DOUBLE) AS x, CAST(superficie_km2 AS DOUBLE) AS y FROM info_distritos WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col_x, 'superficie_km2' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(uf AS DOUBLE) AS x, CAST(dolar AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'uf' AS col_x, 'dolar' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(uf AS DOUBLE) AS x, CAST(ipc AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'uf' AS col_x, 'ipc' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(uf AS DOUBLE) AS x, CAST(imacec AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'uf' AS col_x, 'imacec' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(uf AS DOUBLE) AS x, CAST(tpm AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'uf' AS col_x, 'tpm' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(uf AS DOUBLE) AS x, CAST(tasa_desempleo AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'uf' AS col_x, 'tasa_desempleo' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(dolar AS DOUBLE) AS x, CAST(ipc AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'dolar' AS col_x, 'ipc' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(dolar AS DOUBLE) AS x, CAST(imacec AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'dolar' AS col_x, 'imacec' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(dolar AS DOUBLE) AS x, CAST(tpm AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'dolar' AS col_x, 'tpm' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(dolar AS DOUBLE) AS x, CAST(tasa_desempleo AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'dolar' AS col_x, 'tasa_desempleo' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(ipc AS DOUBLE) AS x, CAST(imacec AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'ipc' AS col_x, 'imacec' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(ipc AS DOUBLE) AS x, CAST(tpm AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'ipc' AS col_x, 'tpm' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(ipc AS DOUBLE) AS x, CAST(tasa_desempleo AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'ipc' AS col_x, 'tasa_desempleo' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(imacec AS DOUBLE) AS x, CAST(tpm AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'imacec' AS col_x, 'tpm' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(imacec AS DOUBLE) AS x, CAST(tasa_desempleo AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'imacec' AS col_x, 'tasa_desempleo' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
UNION ALL
(WITH d AS (SELECT CAST(tpm AS DOUBLE) AS x, CAST(tasa_desempleo AS DOUBLE) AS y FROM datos_macro WHERE isfinite(CAST(tpm AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))),
      r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS xa,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS xb,
                   CASE WHEN MIN(y) = MAX(y) THEN MIN(y) - 0.5 ELSE MIN(y) END AS ya,
                   CASE WHEN MIN(y) = MAX(y) THEN MAX(y) + 0.5 ELSE MAX(y) END AS yb
            FROM d HAVING COUNT(*) > 0),
      bx AS (SELECT CAST(i AS INTEGER) AS bin_x, xa + (xb - xa) * (i - 1) / 10 AS lo,
                    CASE WHEN i = 10 THEN xb ELSE xa + (xb - xa) * i / 10 END AS hi FROM r, range(1, 11) AS g(i)),
      byy AS (SELECT CAST(j AS INTEGER) AS bin_y, ya + (yb - ya) * (j - 1) / 10 AS lo,
                     CASE WHEN j = 10 THEN yb ELSE ya + (yb - ya) * j / 10 END AS hi FROM r, range(1, 11) AS g(j))
 SELECT 'datos_macro' AS table_name, 'tpm' AS col_x, 'tasa_desempleo' AS col_y, bin_x, bin_y,
        COUNT(d.x) FILTER (WHERE d.x >= bx.lo AND (d.x < bx.hi OR (bin_x = 10 AND d.x <= bx.hi))
                           AND d.y >= byy.lo AND (d.y < byy.hi OR (bin_y = 10 AND d.y <= byy.hi))) AS count
 FROM bx CROSS JOIN byy LEFT JOIN d ON TRUE
 GROUP BY bin_x, bin_y)
