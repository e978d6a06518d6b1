-- Rows and exact volume per month, category and mix; nulls are groups.
SELECT id_periodo AS periodo, id_categoria, tipo_mix, COUNT(*) AS cantidad_ventas,
       CAST(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END) AS DOUBLE) AS venta_hecto_litros
FROM venta_historica
GROUP BY id_periodo, id_categoria, tipo_mix
