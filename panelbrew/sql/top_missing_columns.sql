-- The ten columns with the highest null fraction per table.
SELECT table_name, col, CAST(rank AS INTEGER) AS rank, null_frac FROM (
SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY null_frac DESC, col) AS rank FROM (
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col, CAST(COUNT(*) FILTER (WHERE id_categoria IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col, CAST(COUNT(*) FILTER (WHERE id_cliente IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_periodo' AS col, CAST(COUNT(*) FILTER (WHERE id_periodo IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'tipo_mix' AS col, CAST(COUNT(*) FILTER (WHERE tipo_mix IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col, CAST(COUNT(*) FILTER (WHERE id_sku_venta IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'liq_um' AS col, CAST(COUNT(*) FILTER (WHERE (liq_um IS NULL OR isnan(liq_um))) AS DOUBLE) / COUNT(*) AS null_frac
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'fecha_carga' AS col, CAST(COUNT(*) FILTER (WHERE fecha_carga IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM venta_historica
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_cliente' AS col, CAST(COUNT(*) FILTER (WHERE id_cliente IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_barrio' AS col, CAST(COUNT(*) FILTER (WHERE id_barrio IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_comuna' AS col, CAST(COUNT(*) FILTER (WHERE id_comuna IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'segmento' AS col, CAST(COUNT(*) FILTER (WHERE segmento IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'canal' AS col, CAST(COUNT(*) FILTER (WHERE canal IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'descr_flag_patente' AS col, CAST(COUNT(*) FILTER (WHERE descr_flag_patente IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM base_clientes
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col, CAST(COUNT(*) FILTER (WHERE id_barrio IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col, CAST(COUNT(*) FILTER (WHERE (indice_gse IS NULL OR isnan(indice_gse))) AS DOUBLE) / COUNT(*) AS null_frac
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col, CAST(COUNT(*) FILTER (WHERE n_habitantes IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col, CAST(COUNT(*) FILTER (WHERE n_ptos_interes IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'superficie_km2' AS col, CAST(COUNT(*) FILTER (WHERE (superficie_km2 IS NULL OR isnan(superficie_km2))) AS DOUBLE) / COUNT(*) AS null_frac
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'densidad_hab' AS col, CAST(COUNT(*) FILTER (WHERE (densidad_hab IS NULL OR isnan(densidad_hab))) AS DOUBLE) / COUNT(*) AS null_frac
FROM info_distritos
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col, CAST(COUNT(*) FILTER (WHERE id_periodo IS NULL) AS DOUBLE) / COUNT(*) AS null_frac
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col, CAST(COUNT(*) FILTER (WHERE (uf IS NULL OR isnan(uf))) AS DOUBLE) / COUNT(*) AS null_frac
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col, CAST(COUNT(*) FILTER (WHERE (dolar IS NULL OR isnan(dolar))) AS DOUBLE) / COUNT(*) AS null_frac
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'ipc' AS col, CAST(COUNT(*) FILTER (WHERE (ipc IS NULL OR isnan(ipc))) AS DOUBLE) / COUNT(*) AS null_frac
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'imacec' AS col, CAST(COUNT(*) FILTER (WHERE (imacec IS NULL OR isnan(imacec))) AS DOUBLE) / COUNT(*) AS null_frac
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'tpm' AS col, CAST(COUNT(*) FILTER (WHERE (tpm IS NULL OR isnan(tpm))) AS DOUBLE) / COUNT(*) AS null_frac
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'tasa_desempleo' AS col, CAST(COUNT(*) FILTER (WHERE (tasa_desempleo IS NULL OR isnan(tasa_desempleo))) AS DOUBLE) / COUNT(*) AS null_frac
FROM datos_macro))
WHERE rank <= 10
