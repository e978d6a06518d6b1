-- Monthly panel of category 1, every time-series feature, then customer, district and macro columns.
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
