-- First and last ten sales rows in the order of all columns, nulls first.
WITH o AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY id_categoria NULLS FIRST, id_cliente NULLS FIRST, id_periodo NULLS FIRST,
                                 tipo_mix NULLS FIRST, id_sku_venta NULLS FIRST, liq_um NULLS FIRST, fecha_carga NULLS FIRST) AS a,
              COUNT(*) OVER () AS n
    FROM venta_historica
)
SELECT 'head' AS "end", CAST(a AS INTEGER) AS position, id_categoria, id_cliente, id_periodo, tipo_mix, id_sku_venta, liq_um, fecha_carga
FROM o WHERE a <= 10
UNION ALL
SELECT 'tail', CAST(n - a + 1 AS INTEGER), id_categoria, id_cliente, id_periodo, tipo_mix, id_sku_venta, liq_um, fecha_carga
FROM o WHERE a > n - 10
