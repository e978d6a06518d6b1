-- Gaussian density of each measure column on 200 points from min to max, and scaled to 30-bin counts.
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
s AS (
    SELECT table_name, col, COUNT(*) AS n, STDDEV_SAMP(v) AS sd, MIN(v) AS lo, MAX(v) AS hi
    FROM v GROUP BY table_name, col HAVING COUNT(*) >= 2 AND STDDEV_SAMP(v) > 0
),
p AS (
    SELECT table_name, col, n, lo, hi, sd * pow(CAST(n AS DOUBLE), -0.2) AS h, CAST(k AS INTEGER) AS point,
           lo + (hi - lo) * (k - 1) / 199 AS x
    FROM s, range(1, 201) AS g(k)
)
SELECT p.table_name, p.col, point, x,
       SUM(exp(-(x - v.v) * (x - v.v) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density,
       SUM(exp(-(x - v.v) * (x - v.v) / (2 * h * h))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 30 AS scaled
FROM p JOIN v ON p.table_name = v.table_name AND p.col = v.col
GROUP BY p.table_name, p.col, point, x, n, h, lo, hi
