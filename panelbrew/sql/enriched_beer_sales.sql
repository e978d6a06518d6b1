-- Beer lines left-joined to customer, the customer's district and the month's macro row.
SELECT v.id_categoria, v.id_cliente, v.id_periodo, v.tipo_mix, v.id_sku_venta, v.liq_um,
       c.id_barrio, c.id_comuna, c.segmento, c.canal, c.descr_flag_patente,
       d.indice_gse, d.n_habitantes, d.n_ptos_interes, d.superficie_km2, d.densidad_hab,
       m.uf, m.dolar, m.ipc, m.imacec, m.tpm, m.tasa_desempleo
FROM venta_historica v
LEFT JOIN base_clientes c ON v.id_cliente = c.id_cliente
LEFT JOIN info_distritos d ON c.id_barrio = d.id_barrio
LEFT JOIN datos_macro m ON v.id_periodo = m.id_periodo
WHERE v.id_categoria = 1
