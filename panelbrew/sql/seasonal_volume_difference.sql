-- Twelve-row difference of the month-on-month change.
WITH panel AS (
    SELECT id_cliente, id_periodo,
           CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen
    FROM venta_historica
    WHERE id_categoria = 1 AND id_cliente IS NOT NULL
    GROUP BY id_cliente, id_periodo
),
d1 AS (
    SELECT *, volumen - LAG(volumen, 1) OVER (PARTITION BY id_cliente ORDER BY id_periodo) AS volumen_dif1
    FROM panel
)
SELECT id_cliente, id_periodo, volumen, volumen_dif1,
       volumen_dif1 - LAG(volumen_dif1, 12) OVER (PARTITION BY id_cliente ORDER BY id_periodo) AS volumen_dif1_dif12
FROM d1
