-- Every calendar month between a customer's first and last valid month; empty months get 0.
WITH panel AS (
    SELECT id_cliente, id_periodo,
           CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen
    FROM venta_historica
    WHERE id_categoria = 1 AND id_cliente IS NOT NULL
      AND id_periodo BETWEEN 100001 AND 999912 AND id_periodo % 100 BETWEEN 1 AND 12
    GROUP BY id_cliente, id_periodo
),
bounds AS (
    SELECT id_cliente, MIN((id_periodo // 100) * 12 + id_periodo % 100) AS lo,
           MAX((id_periodo // 100) * 12 + id_periodo % 100) AS hi
    FROM panel GROUP BY id_cliente
),
cal AS (
    SELECT id_cliente, CAST(((i - 1) // 12) * 100 + (i - 1) % 12 + 1 AS INTEGER) AS id_periodo
    FROM bounds, generate_series(lo, hi) AS g(i)
)
SELECT cal.id_cliente, cal.id_periodo, COALESCE(panel.volumen, 0.0) AS volumen, panel.id_cliente IS NULL AS filled
FROM cal LEFT JOIN panel USING (id_cliente, id_periodo)
