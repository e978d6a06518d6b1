-- Rows and volume per category and months between sales month and UTC load month.
SELECT id_categoria,
       CAST(year(fecha_carga) * 12 + month(fecha_carga) - ((id_periodo // 100) * 12 + id_periodo % 100) AS INTEGER) AS lag_months,
       COUNT(*) AS n_rows,
       CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volume
FROM venta_historica
WHERE id_periodo BETWEEN 100001 AND 999912 AND id_periodo % 100 BETWEEN 1 AND 12
GROUP BY 1, 2
