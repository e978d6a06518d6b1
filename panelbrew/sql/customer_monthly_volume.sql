-- Exact net volume and line count per category, customer and month.
SELECT id_categoria, id_cliente, id_periodo,
       CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen,
       COUNT(*) AS n_rows
FROM venta_historica
WHERE id_categoria IN (1, 3) AND id_cliente IS NOT NULL
GROUP BY id_categoria, id_cliente, id_periodo
