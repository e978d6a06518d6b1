-- Six-row volume, its six-row difference and that difference six rows ahead.
WITH panel AS (
    SELECT id_cliente, id_periodo,
           CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen
    FROM venta_historica
    WHERE id_categoria = 1 AND id_cliente IS NOT NULL
    GROUP BY id_cliente, id_periodo
),
sem AS (
    SELECT *, SUM(volumen) OVER (PARTITION BY id_cliente ORDER BY id_periodo ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS volumen_sem
    FROM panel
),
dif AS (
    SELECT *, volumen_sem - LAG(volumen_sem, 6) OVER (PARTITION BY id_cliente ORDER BY id_periodo) AS volumen_sem_dif6
    FROM sem
)
SELECT id_cliente, id_periodo, volumen, volumen_sem, volumen_sem_dif6,
       LEAD(volumen_sem_dif6, 6) OVER (PARTITION BY id_cliente ORDER BY id_periodo) AS volumen_sem_dif6_fut
FROM dif
