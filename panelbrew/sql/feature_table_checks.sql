-- Size, repeated customer-month keys and null fractions of the beer feature table.
WITH ft AS (
WITH panel AS (
    SELECT id_cliente, id_periodo,
           CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen
    FROM venta_historica
    WHERE id_categoria = 1 AND id_cliente IS NOT NULL
    GROUP BY id_cliente, id_periodo
),
s1 AS (
    SELECT *,
           SUM(volumen) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS volumen_sem,
           volumen - LAG(volumen, 1) OVER w AS volumen_dif1,
           CASE WHEN volumen > 0 THEN 1 ELSE 0 END AS compra
    FROM panel
    WINDOW w AS (PARTITION BY id_cliente ORDER BY id_periodo)
),
s2 AS (
    SELECT *,
           LAG(volumen_sem, 6) OVER w AS volumen_sem_ar1,
           LAG(volumen_sem, 12) OVER w AS volumen_sem_ar2,
           LEAD(volumen_sem, 6) OVER w AS volumen_sem_fut,
           volumen_dif1 - LAG(volumen_dif1, 12) OVER w AS volumen_dif1_dif12,
           volumen_sem - LAG(volumen_sem, 6) OVER w AS volumen_sem_dif6,
           SUM(compra) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS F_12m,
           CASE WHEN compra = 1 THEN SUM(compra) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) END AS c
    FROM s1
    WINDOW w AS (PARTITION BY id_cliente ORDER BY id_periodo)
),
f AS (
    SELECT id_cliente, id_periodo, volumen, volumen_sem, volumen_sem_ar1, volumen_sem_ar2, volumen_sem_fut,
           volumen_dif1, volumen_dif1_dif12, volumen_sem_dif6,
           volumen_dif1_dif12 AS ar_mes0, volumen_sem_dif6 AS ar0,
           LAG(volumen_dif1_dif12, 1) OVER w AS ar_mes1, LAG(volumen_sem_dif6, 6) OVER w AS ar1,
           LAG(volumen_dif1_dif12, 2) OVER w AS ar_mes2, LAG(volumen_sem_dif6, 12) OVER w AS ar2,
           LAG(volumen_dif1_dif12, 3) OVER w AS ar_mes3, LAG(volumen_sem_dif6, 18) OVER w AS ar3,
           LEAD(volumen_sem_dif6, 6) OVER w AS volumen_sem_dif6_fut,
           compra, F_12m,
           CAST(COALESCE(LAST_VALUE(c IGNORE NULLS) OVER (w ROWS BETWEEN 12 PRECEDING AND CURRENT ROW), 12) AS INTEGER) AS R
    FROM s2
    WINDOW w AS (PARTITION BY id_cliente ORDER BY id_periodo)
)
SELECT f.*, c.id_barrio, c.id_comuna, c.segmento, c.canal, c.descr_flag_patente,
       d.indice_gse, d.n_habitantes, d.n_ptos_interes, d.superficie_km2, d.densidad_hab,
       m.uf, m.dolar, m.ipc, m.imacec, m.tpm, m.tasa_desempleo
FROM f
LEFT JOIN base_clientes c ON f.id_cliente = c.id_cliente
LEFT JOIN info_distritos d ON c.id_barrio = d.id_barrio
LEFT JOIN datos_macro m ON f.id_periodo = m.id_periodo
),
dups AS (SELECT SUM(c - 1) AS d FROM (SELECT COUNT(*) AS c FROM ft GROUP BY id_cliente, id_periodo)),
fr AS (
    SELECT 'id_cliente' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE id_cliente IS NULL) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'id_periodo' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE id_periodo IS NULL) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'volumen' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (volumen IS NULL OR isnan(volumen))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'volumen_sem' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (volumen_sem IS NULL OR isnan(volumen_sem))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'volumen_sem_ar1' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (volumen_sem_ar1 IS NULL OR isnan(volumen_sem_ar1))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'volumen_sem_ar2' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (volumen_sem_ar2 IS NULL OR isnan(volumen_sem_ar2))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'volumen_sem_fut' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (volumen_sem_fut IS NULL OR isnan(volumen_sem_fut))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'volumen_dif1' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (volumen_dif1 IS NULL OR isnan(volumen_dif1))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'volumen_dif1_dif12' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (volumen_dif1_dif12 IS NULL OR isnan(volumen_dif1_dif12))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'volumen_sem_dif6' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (volumen_sem_dif6 IS NULL OR isnan(volumen_sem_dif6))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'ar_mes0' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (ar_mes0 IS NULL OR isnan(ar_mes0))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'ar0' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (ar0 IS NULL OR isnan(ar0))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'ar_mes1' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (ar_mes1 IS NULL OR isnan(ar_mes1))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'ar1' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (ar1 IS NULL OR isnan(ar1))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'ar_mes2' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (ar_mes2 IS NULL OR isnan(ar_mes2))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'ar2' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (ar2 IS NULL OR isnan(ar2))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'ar_mes3' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (ar_mes3 IS NULL OR isnan(ar_mes3))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'ar3' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (ar3 IS NULL OR isnan(ar3))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'volumen_sem_dif6_fut' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (volumen_sem_dif6_fut IS NULL OR isnan(volumen_sem_dif6_fut))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'compra' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE compra IS NULL) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'F_12m' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE F_12m IS NULL) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'R' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE R IS NULL) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'id_barrio' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE id_barrio IS NULL) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'id_comuna' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE id_comuna IS NULL) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'segmento' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE segmento IS NULL) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'canal' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE canal IS NULL) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'descr_flag_patente' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE descr_flag_patente IS NULL) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'indice_gse' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (indice_gse IS NULL OR isnan(indice_gse))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'n_habitantes' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE n_habitantes IS NULL) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'n_ptos_interes' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE n_ptos_interes IS NULL) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'superficie_km2' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (superficie_km2 IS NULL OR isnan(superficie_km2))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'densidad_hab' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (densidad_hab IS NULL OR isnan(densidad_hab))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'uf' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (uf IS NULL OR isnan(uf))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'dolar' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (dolar IS NULL OR isnan(dolar))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'ipc' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (ipc IS NULL OR isnan(ipc))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'imacec' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (imacec IS NULL OR isnan(imacec))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'tpm' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (tpm IS NULL OR isnan(tpm))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
UNION ALL
    SELECT 'tasa_desempleo' AS col, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE (tasa_desempleo IS NULL OR isnan(tasa_desempleo))) AS DOUBLE) / COUNT(*) AS null_frac FROM ft
)
SELECT col, n_rows, (SELECT d FROM dups) AS n_duplicate_keys, null_frac,
       CAST(ROW_NUMBER() OVER (ORDER BY null_frac DESC, col) AS INTEGER) AS rank,
       ROW_NUMBER() OVER (ORDER BY null_frac DESC, col) <= 10 AS top10
FROM fr
