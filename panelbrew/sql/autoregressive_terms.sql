-- Four lags of the seasonal difference and four six-row lags of the semester difference.
WITH panel AS (
    SELECT id_cliente, id_periodo,
           CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen
    FROM venta_historica
    WHERE id_categoria = 1 AND id_cliente IS NOT NULL
    GROUP BY id_cliente, id_periodo
),
sem AS (
    SELECT *,
           SUM(volumen) OVER (PARTITION BY id_cliente ORDER BY id_periodo ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS volumen_sem,
           volumen - LAG(volumen, 1) OVER (PARTITION BY id_cliente ORDER BY id_periodo) AS volumen_dif1
    FROM panel
),
dif AS (
    SELECT *,
           volumen_dif1 - LAG(volumen_dif1, 12) OVER (PARTITION BY id_cliente ORDER BY id_periodo) AS dd,
           volumen_sem - LAG(volumen_sem, 6) OVER (PARTITION BY id_cliente ORDER BY id_periodo) AS sd
    FROM sem
)
SELECT id_cliente, id_periodo, volumen,
       dd AS ar_mes0,
       LAG(dd, 1) OVER w AS ar_mes1, LAG(dd, 2) OVER w AS ar_mes2, LAG(dd, 3) OVER w AS ar_mes3,
       sd AS ar0,
       LAG(sd, 6) OVER w AS ar1, LAG(sd, 12) OVER w AS ar2, LAG(sd, 18) OVER w AS ar3
FROM dif
WINDOW w AS (PARTITION BY id_cliente ORDER BY id_periodo)
