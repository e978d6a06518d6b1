-- The ten most repeated whole sales rows.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, id_categoria NULLS FIRST, id_cliente NULLS FIRST, id_periodo NULLS FIRST,
                               tipo_mix NULLS FIRST, id_sku_venta NULLS FIRST, liq_um NULLS FIRST, fecha_carga NULLS FIRST) AS INTEGER) AS rank,
       id_categoria, id_cliente, id_periodo, tipo_mix, id_sku_venta, liq_um, fecha_carga, n
FROM (SELECT *, COUNT(*) AS n FROM venta_historica GROUP BY ALL HAVING COUNT(*) >= 2)
QUALIFY rank <= 10
