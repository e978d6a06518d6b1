-- Final running volume per category, customer and month after the whole feed.
SELECT id_categoria, id_cliente, id_periodo,
       CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen,
       COUNT(*) AS n_rows, MAX(fecha_carga) AS last_load
FROM venta_historica
WHERE id_cliente IS NOT NULL AND id_categoria IS NOT NULL
GROUP BY id_categoria, id_cliente, id_periodo
