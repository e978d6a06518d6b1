-- Beer lines with the six declared sales columns, values as stored.
SELECT id_categoria, id_cliente, id_periodo, tipo_mix, id_sku_venta, liq_um
FROM venta_historica
WHERE id_categoria = 1
