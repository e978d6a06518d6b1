-- Trailing six-row volume per beer customer.
WITH panel AS (
    SELECT id_cliente, id_periodo,
           CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen
    FROM venta_historica
    WHERE id_categoria = 1 AND id_cliente IS NOT NULL
    GROUP BY id_cliente, id_periodo
)
SELECT id_cliente, id_periodo, volumen,
       SUM(volumen) OVER (PARTITION BY id_cliente ORDER BY id_periodo ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS volumen_sem
FROM panel
