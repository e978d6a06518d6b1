-- After the last load, which ends at the newest row: the refreshed columns of a full rebuild.
WITH panel AS (
    SELECT id_cliente, id_periodo,
           CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen
    FROM venta_historica
    WHERE id_categoria = 1 AND id_cliente IS NOT NULL
    GROUP BY id_cliente, id_periodo
),
s1 AS (
    SELECT *, SUM(volumen) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS volumen_sem,
           CASE WHEN volumen > 0 THEN 1 ELSE 0 END AS compra
    FROM panel WINDOW w AS (PARTITION BY id_cliente ORDER BY id_periodo)
),
s2 AS (
    SELECT *, volumen_sem - LAG(volumen_sem, 6) OVER w AS volumen_sem_dif6,
           SUM(compra) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS F_12m
    FROM s1 WINDOW w AS (PARTITION BY id_cliente ORDER BY id_periodo)
)
SELECT id_cliente, id_periodo, volumen, volumen_sem, volumen_sem_dif6,
       LEAD(volumen_sem_dif6, 6) OVER (PARTITION BY id_cliente ORDER BY id_periodo) AS volumen_sem_dif6_fut,
       compra, F_12m
FROM s2
