-- Null audit of the sales columns (NaN counts as null in liq_um).
WITH c AS (
    SELECT COUNT(*) AS n,
           COUNT(*) - COUNT(id_categoria) AS m1, COUNT(*) - COUNT(id_cliente) AS m2,
           COUNT(*) - COUNT(id_periodo) AS m3, COUNT(*) - COUNT(tipo_mix) AS m4,
           COUNT(*) - COUNT(id_sku_venta) AS m5,
           COUNT(*) FILTER (WHERE liq_um IS NULL OR isnan(liq_um)) AS m6,
           COUNT(*) - COUNT(fecha_carga) AS m7
    FROM venta_historica
)
SELECT position, column_name, data_type, n AS n_rows, n_nulls, round(100.0 * n_nulls / n, 2) AS pct_null
FROM c, (VALUES (1, 'id_categoria', 'int'), (2, 'id_cliente', 'bigint'), (3, 'id_periodo', 'int'),
                (4, 'tipo_mix', 'string'), (5, 'id_sku_venta', 'bigint'), (6, 'liq_um', 'double'),
                (7, 'fecha_carga', 'timestamp')) AS t(position, column_name, data_type),
     LATERAL (SELECT CASE position WHEN 1 THEN m1 WHEN 2 THEN m2 WHEN 3 THEN m3 WHEN 4 THEN m4
                                   WHEN 5 THEN m5 WHEN 6 THEN m6 ELSE m7 END AS n_nulls)
