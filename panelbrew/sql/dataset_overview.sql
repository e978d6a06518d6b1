-- Shape and per-column type and non-null count of the five analysed datasets.
SELECT 'clientes' AS dataset, 'id_cliente' AS col, 'bigint' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT id_cliente IS NULL) AS non_null
FROM base_clientes
UNION ALL
SELECT 'clientes' AS dataset, 'id_barrio' AS col, 'bigint' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT id_barrio IS NULL) AS non_null
FROM base_clientes
UNION ALL
SELECT 'clientes' AS dataset, 'id_comuna' AS col, 'bigint' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT id_comuna IS NULL) AS non_null
FROM base_clientes
UNION ALL
SELECT 'clientes' AS dataset, 'segmento' AS col, 'string' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT segmento IS NULL) AS non_null
FROM base_clientes
UNION ALL
SELECT 'clientes' AS dataset, 'canal' AS col, 'string' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT canal IS NULL) AS non_null
FROM base_clientes
UNION ALL
SELECT 'clientes' AS dataset, 'descr_flag_patente' AS col, 'string' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT descr_flag_patente IS NULL) AS non_null
FROM base_clientes
UNION ALL
SELECT 'barrios' AS dataset, 'id_barrio' AS col, 'bigint' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT id_barrio IS NULL) AS non_null
FROM info_distritos
UNION ALL
SELECT 'barrios' AS dataset, 'indice_gse' AS col, 'double' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT (indice_gse IS NULL OR isnan(indice_gse))) AS non_null
FROM info_distritos
UNION ALL
SELECT 'barrios' AS dataset, 'n_habitantes' AS col, 'bigint' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT n_habitantes IS NULL) AS non_null
FROM info_distritos
UNION ALL
SELECT 'barrios' AS dataset, 'n_ptos_interes' AS col, 'bigint' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT n_ptos_interes IS NULL) AS non_null
FROM info_distritos
UNION ALL
SELECT 'barrios' AS dataset, 'superficie_km2' AS col, 'double' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT (superficie_km2 IS NULL OR isnan(superficie_km2))) AS non_null
FROM info_distritos
UNION ALL
SELECT 'barrios' AS dataset, 'densidad_hab' AS col, 'double' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT (densidad_hab IS NULL OR isnan(densidad_hab))) AS non_null
FROM info_distritos
UNION ALL
SELECT 'macro_vars' AS dataset, 'id_periodo' AS col, 'int' AS dtype, COUNT(*) AS n_rows,
       7 AS n_columns, COUNT(*) FILTER (WHERE NOT id_periodo IS NULL) AS non_null
FROM datos_macro
UNION ALL
SELECT 'macro_vars' AS dataset, 'uf' AS col, 'double' AS dtype, COUNT(*) AS n_rows,
       7 AS n_columns, COUNT(*) FILTER (WHERE NOT (uf IS NULL OR isnan(uf))) AS non_null
FROM datos_macro
UNION ALL
SELECT 'macro_vars' AS dataset, 'dolar' AS col, 'double' AS dtype, COUNT(*) AS n_rows,
       7 AS n_columns, COUNT(*) FILTER (WHERE NOT (dolar IS NULL OR isnan(dolar))) AS non_null
FROM datos_macro
UNION ALL
SELECT 'macro_vars' AS dataset, 'ipc' AS col, 'double' AS dtype, COUNT(*) AS n_rows,
       7 AS n_columns, COUNT(*) FILTER (WHERE NOT (ipc IS NULL OR isnan(ipc))) AS non_null
FROM datos_macro
UNION ALL
SELECT 'macro_vars' AS dataset, 'imacec' AS col, 'double' AS dtype, COUNT(*) AS n_rows,
       7 AS n_columns, COUNT(*) FILTER (WHERE NOT (imacec IS NULL OR isnan(imacec))) AS non_null
FROM datos_macro
UNION ALL
SELECT 'macro_vars' AS dataset, 'tpm' AS col, 'double' AS dtype, COUNT(*) AS n_rows,
       7 AS n_columns, COUNT(*) FILTER (WHERE NOT (tpm IS NULL OR isnan(tpm))) AS non_null
FROM datos_macro
UNION ALL
SELECT 'macro_vars' AS dataset, 'tasa_desempleo' AS col, 'double' AS dtype, COUNT(*) AS n_rows,
       7 AS n_columns, COUNT(*) FILTER (WHERE NOT (tasa_desempleo IS NULL OR isnan(tasa_desempleo))) AS non_null
FROM datos_macro
UNION ALL
SELECT 'ventas_cervezas' AS dataset, 'id_categoria' AS col, 'int' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT id_categoria IS NULL) AS non_null
FROM venta_historica WHERE id_categoria = 1
UNION ALL
SELECT 'ventas_cervezas' AS dataset, 'id_cliente' AS col, 'bigint' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT id_cliente IS NULL) AS non_null
FROM venta_historica WHERE id_categoria = 1
UNION ALL
SELECT 'ventas_cervezas' AS dataset, 'id_periodo' AS col, 'int' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT id_periodo IS NULL) AS non_null
FROM venta_historica WHERE id_categoria = 1
UNION ALL
SELECT 'ventas_cervezas' AS dataset, 'tipo_mix' AS col, 'string' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT tipo_mix IS NULL) AS non_null
FROM venta_historica WHERE id_categoria = 1
UNION ALL
SELECT 'ventas_cervezas' AS dataset, 'id_sku_venta' AS col, 'bigint' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT id_sku_venta IS NULL) AS non_null
FROM venta_historica WHERE id_categoria = 1
UNION ALL
SELECT 'ventas_cervezas' AS dataset, 'liq_um' AS col, 'double' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT (liq_um IS NULL OR isnan(liq_um))) AS non_null
FROM venta_historica WHERE id_categoria = 1
UNION ALL
SELECT 'ventas_analcoholicos' AS dataset, 'id_categoria' AS col, 'int' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT id_categoria IS NULL) AS non_null
FROM venta_historica WHERE id_categoria = 3
UNION ALL
SELECT 'ventas_analcoholicos' AS dataset, 'id_cliente' AS col, 'bigint' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT id_cliente IS NULL) AS non_null
FROM venta_historica WHERE id_categoria = 3
UNION ALL
SELECT 'ventas_analcoholicos' AS dataset, 'id_periodo' AS col, 'int' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT id_periodo IS NULL) AS non_null
FROM venta_historica WHERE id_categoria = 3
UNION ALL
SELECT 'ventas_analcoholicos' AS dataset, 'tipo_mix' AS col, 'string' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT tipo_mix IS NULL) AS non_null
FROM venta_historica WHERE id_categoria = 3
UNION ALL
SELECT 'ventas_analcoholicos' AS dataset, 'id_sku_venta' AS col, 'bigint' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT id_sku_venta IS NULL) AS non_null
FROM venta_historica WHERE id_categoria = 3
UNION ALL
SELECT 'ventas_analcoholicos' AS dataset, 'liq_um' AS col, 'double' AS dtype, COUNT(*) AS n_rows,
       6 AS n_columns, COUNT(*) FILTER (WHERE NOT (liq_um IS NULL OR isnan(liq_um))) AS non_null
FROM venta_historica WHERE id_categoria = 3
