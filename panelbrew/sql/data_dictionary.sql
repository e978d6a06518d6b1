-- Type, distinct non-null values and null percentage per column.
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col, 'int' AS dtype,
       COUNT(DISTINCT id_categoria) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_categoria IS NULL) / COUNT(*), 2) AS null_pct
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col, 'bigint' AS dtype,
       COUNT(DISTINCT id_cliente) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_cliente IS NULL) / COUNT(*), 2) AS null_pct
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_periodo' AS col, 'int' AS dtype,
       COUNT(DISTINCT id_periodo) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_periodo IS NULL) / COUNT(*), 2) AS null_pct
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'tipo_mix' AS col, 'string' AS dtype,
       COUNT(DISTINCT tipo_mix) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE tipo_mix IS NULL) / COUNT(*), 2) AS null_pct
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col, 'bigint' AS dtype,
       COUNT(DISTINCT id_sku_venta) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_sku_venta IS NULL) / COUNT(*), 2) AS null_pct
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'liq_um' AS col, 'double' AS dtype,
       COUNT(DISTINCT CASE WHEN liq_um = 0 THEN 0.0 WHEN NOT isnan(liq_um) THEN liq_um END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (liq_um IS NULL OR isnan(liq_um))) / COUNT(*), 2) AS null_pct
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'fecha_carga' AS col, 'timestamp' AS dtype,
       COUNT(DISTINCT fecha_carga) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE fecha_carga IS NULL) / COUNT(*), 2) AS null_pct
FROM venta_historica
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_cliente' AS col, 'bigint' AS dtype,
       COUNT(DISTINCT id_cliente) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_cliente IS NULL) / COUNT(*), 2) AS null_pct
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_barrio' AS col, 'bigint' AS dtype,
       COUNT(DISTINCT id_barrio) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_barrio IS NULL) / COUNT(*), 2) AS null_pct
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_comuna' AS col, 'bigint' AS dtype,
       COUNT(DISTINCT id_comuna) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_comuna IS NULL) / COUNT(*), 2) AS null_pct
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'segmento' AS col, 'string' AS dtype,
       COUNT(DISTINCT segmento) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE segmento IS NULL) / COUNT(*), 2) AS null_pct
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'canal' AS col, 'string' AS dtype,
       COUNT(DISTINCT canal) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE canal IS NULL) / COUNT(*), 2) AS null_pct
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'descr_flag_patente' AS col, 'string' AS dtype,
       COUNT(DISTINCT descr_flag_patente) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE descr_flag_patente IS NULL) / COUNT(*), 2) AS null_pct
FROM base_clientes
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col, 'bigint' AS dtype,
       COUNT(DISTINCT id_barrio) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_barrio IS NULL) / COUNT(*), 2) AS null_pct
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col, 'double' AS dtype,
       COUNT(DISTINCT CASE WHEN indice_gse = 0 THEN 0.0 WHEN NOT isnan(indice_gse) THEN indice_gse END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (indice_gse IS NULL OR isnan(indice_gse))) / COUNT(*), 2) AS null_pct
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col, 'bigint' AS dtype,
       COUNT(DISTINCT n_habitantes) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE n_habitantes IS NULL) / COUNT(*), 2) AS null_pct
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col, 'bigint' AS dtype,
       COUNT(DISTINCT n_ptos_interes) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE n_ptos_interes IS NULL) / COUNT(*), 2) AS null_pct
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'superficie_km2' AS col, 'double' AS dtype,
       COUNT(DISTINCT CASE WHEN superficie_km2 = 0 THEN 0.0 WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (superficie_km2 IS NULL OR isnan(superficie_km2))) / COUNT(*), 2) AS null_pct
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'densidad_hab' AS col, 'double' AS dtype,
       COUNT(DISTINCT CASE WHEN densidad_hab = 0 THEN 0.0 WHEN NOT isnan(densidad_hab) THEN densidad_hab END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (densidad_hab IS NULL OR isnan(densidad_hab))) / COUNT(*), 2) AS null_pct
FROM info_distritos
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col, 'int' AS dtype,
       COUNT(DISTINCT id_periodo) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_periodo IS NULL) / COUNT(*), 2) AS null_pct
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col, 'double' AS dtype,
       COUNT(DISTINCT CASE WHEN uf = 0 THEN 0.0 WHEN NOT isnan(uf) THEN uf END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (uf IS NULL OR isnan(uf))) / COUNT(*), 2) AS null_pct
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col, 'double' AS dtype,
       COUNT(DISTINCT CASE WHEN dolar = 0 THEN 0.0 WHEN NOT isnan(dolar) THEN dolar END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (dolar IS NULL OR isnan(dolar))) / COUNT(*), 2) AS null_pct
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'ipc' AS col, 'double' AS dtype,
       COUNT(DISTINCT CASE WHEN ipc = 0 THEN 0.0 WHEN NOT isnan(ipc) THEN ipc END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (ipc IS NULL OR isnan(ipc))) / COUNT(*), 2) AS null_pct
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'imacec' AS col, 'double' AS dtype,
       COUNT(DISTINCT CASE WHEN imacec = 0 THEN 0.0 WHEN NOT isnan(imacec) THEN imacec END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (imacec IS NULL OR isnan(imacec))) / COUNT(*), 2) AS null_pct
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'tpm' AS col, 'double' AS dtype,
       COUNT(DISTINCT CASE WHEN tpm = 0 THEN 0.0 WHEN NOT isnan(tpm) THEN tpm END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (tpm IS NULL OR isnan(tpm))) / COUNT(*), 2) AS null_pct
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'tasa_desempleo' AS col, 'double' AS dtype,
       COUNT(DISTINCT CASE WHEN tasa_desempleo = 0 THEN 0.0 WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (tasa_desempleo IS NULL OR isnan(tasa_desempleo))) / COUNT(*), 2) AS null_pct
FROM datos_macro
