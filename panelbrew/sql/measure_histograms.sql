-- Thirty equal-width bins per measure column: [lo, hi), the last bin closed; every bin listed.
WITH v AS (
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col, v FROM (SELECT CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END AS v FROM info_distritos) WHERE v IS NOT NULL
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col, v FROM (SELECT CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END AS v FROM info_distritos) WHERE v IS NOT NULL
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col, v FROM (SELECT CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END AS v FROM info_distritos) WHERE v IS NOT NULL
UNION ALL
SELECT 'info_distritos' AS table_name, 'superficie_km2' AS col, v FROM (SELECT CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END AS v FROM info_distritos) WHERE v IS NOT NULL
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col, v FROM (SELECT CASE WHEN isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END AS v FROM datos_macro) WHERE v IS NOT NULL
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col, v FROM (SELECT CASE WHEN isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END AS v FROM datos_macro) WHERE v IS NOT NULL
UNION ALL
SELECT 'datos_macro' AS table_name, 'ipc' AS col, v FROM (SELECT CASE WHEN isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END AS v FROM datos_macro) WHERE v IS NOT NULL
UNION ALL
SELECT 'datos_macro' AS table_name, 'imacec' AS col, v FROM (SELECT CASE WHEN isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END AS v FROM datos_macro) WHERE v IS NOT NULL
UNION ALL
SELECT 'datos_macro' AS table_name, 'tpm' AS col, v FROM (SELECT CASE WHEN isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END AS v FROM datos_macro) WHERE v IS NOT NULL
UNION ALL
SELECT 'datos_macro' AS table_name, 'tasa_desempleo' AS col, v FROM (SELECT CASE WHEN isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END AS v FROM datos_macro) WHERE v IS NOT NULL
),
r AS (
    SELECT table_name, col,
           CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS a,
           CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS b
    FROM v GROUP BY table_name, col
),
bins AS (
    SELECT table_name, col, CAST(i AS INTEGER) AS bin, a + (b - a) * (i - 1) / 30 AS lo,
           CASE WHEN i = 30 THEN b ELSE a + (b - a) * i / 30 END AS hi
    FROM r, range(1, 31) AS g(i)
)
SELECT bins.table_name, bins.col, bin, lo, hi,
       COUNT(v.v) FILTER (WHERE v.v >= lo AND (v.v < hi OR (bin = 30 AND v.v <= hi))) AS count
FROM bins LEFT JOIN v ON bins.table_name = v.table_name AND bins.col = v.col
GROUP BY bins.table_name, bins.col, bin, lo, hi
