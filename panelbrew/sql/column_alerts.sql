-- Column warnings: constant, unique, high cardinality, missing, zeros, skewed, imbalance, correlated.
WITH s AS (
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT id_categoria) AS nunique, COUNT(*) FILTER (WHERE id_categoria IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE CAST(id_categoria AS DOUBLE) = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) THEN CAST(id_categoria AS DOUBLE) END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) THEN CAST(id_categoria AS DOUBLE) END) = MAX(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) THEN CAST(id_categoria AS DOUBLE) END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) THEN CAST(id_categoria AS DOUBLE) END) END END AS skew, NULL AS top_share
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT id_cliente) AS nunique, COUNT(*) FILTER (WHERE id_cliente IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE CAST(id_cliente AS DOUBLE) = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) = MAX(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) END END AS skew, NULL AS top_share
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_periodo' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT id_periodo) AS nunique, COUNT(*) FILTER (WHERE id_periodo IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE CAST(id_periodo AS DOUBLE) = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) = MAX(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) END END AS skew, NULL AS top_share
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'tipo_mix' AS col, FALSE AS is_num, TRUE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT tipo_mix) AS nunique, COUNT(*) FILTER (WHERE tipo_mix IS NULL) AS n_missing,
       0 AS n_zeros, NULL AS skew, (SELECT MAX(k) FROM (SELECT COUNT(*) AS k FROM venta_historica WHERE tipo_mix IS NOT NULL GROUP BY tipo_mix)) / NULLIF(CAST(COUNT(tipo_mix) AS DOUBLE), 0) AS top_share
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT id_sku_venta) AS nunique, COUNT(*) FILTER (WHERE id_sku_venta IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE CAST(id_sku_venta AS DOUBLE) = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_sku_venta AS DOUBLE) END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_sku_venta AS DOUBLE) END) = MAX(CASE WHEN isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_sku_venta AS DOUBLE) END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_sku_venta AS DOUBLE) END) END END AS skew, NULL AS top_share
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'liq_um' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT CASE WHEN liq_um = 0 THEN 0.0 WHEN NOT isnan(liq_um) THEN liq_um END) AS nunique, COUNT(*) FILTER (WHERE (liq_um IS NULL OR isnan(liq_um))) AS n_missing,
       COUNT(*) FILTER (WHERE CASE WHEN NOT isnan(liq_um) THEN liq_um END = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CASE WHEN NOT isnan(liq_um) THEN liq_um END END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CASE WHEN NOT isnan(liq_um) THEN liq_um END END) = MAX(CASE WHEN isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CASE WHEN NOT isnan(liq_um) THEN liq_um END END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CASE WHEN NOT isnan(liq_um) THEN liq_um END END) END END AS skew, NULL AS top_share
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'fecha_carga' AS col, FALSE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT fecha_carga) AS nunique, COUNT(*) FILTER (WHERE fecha_carga IS NULL) AS n_missing,
       0 AS n_zeros, NULL AS skew, NULL AS top_share
FROM venta_historica
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_cliente' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT id_cliente) AS nunique, COUNT(*) FILTER (WHERE id_cliente IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE CAST(id_cliente AS DOUBLE) = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) = MAX(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) END END AS skew, NULL AS top_share
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_barrio' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT id_barrio) AS nunique, COUNT(*) FILTER (WHERE id_barrio IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE CAST(id_barrio AS DOUBLE) = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) = MAX(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) END END AS skew, NULL AS top_share
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_comuna' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT id_comuna) AS nunique, COUNT(*) FILTER (WHERE id_comuna IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE CAST(id_comuna AS DOUBLE) = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) = MAX(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) END END AS skew, NULL AS top_share
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'segmento' AS col, FALSE AS is_num, TRUE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT segmento) AS nunique, COUNT(*) FILTER (WHERE segmento IS NULL) AS n_missing,
       0 AS n_zeros, NULL AS skew, (SELECT MAX(k) FROM (SELECT COUNT(*) AS k FROM base_clientes WHERE segmento IS NOT NULL GROUP BY segmento)) / NULLIF(CAST(COUNT(segmento) AS DOUBLE), 0) AS top_share
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'canal' AS col, FALSE AS is_num, TRUE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT canal) AS nunique, COUNT(*) FILTER (WHERE canal IS NULL) AS n_missing,
       0 AS n_zeros, NULL AS skew, (SELECT MAX(k) FROM (SELECT COUNT(*) AS k FROM base_clientes WHERE canal IS NOT NULL GROUP BY canal)) / NULLIF(CAST(COUNT(canal) AS DOUBLE), 0) AS top_share
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'descr_flag_patente' AS col, FALSE AS is_num, TRUE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT descr_flag_patente) AS nunique, COUNT(*) FILTER (WHERE descr_flag_patente IS NULL) AS n_missing,
       0 AS n_zeros, NULL AS skew, (SELECT MAX(k) FROM (SELECT COUNT(*) AS k FROM base_clientes WHERE descr_flag_patente IS NOT NULL GROUP BY descr_flag_patente)) / NULLIF(CAST(COUNT(descr_flag_patente) AS DOUBLE), 0) AS top_share
FROM base_clientes
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT id_barrio) AS nunique, COUNT(*) FILTER (WHERE id_barrio IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE CAST(id_barrio AS DOUBLE) = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) = MAX(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) END END AS skew, NULL AS top_share
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT CASE WHEN indice_gse = 0 THEN 0.0 WHEN NOT isnan(indice_gse) THEN indice_gse END) AS nunique, COUNT(*) FILTER (WHERE (indice_gse IS NULL OR isnan(indice_gse))) AS n_missing,
       COUNT(*) FILTER (WHERE CASE WHEN NOT isnan(indice_gse) THEN indice_gse END = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END) = MAX(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END) END END AS skew, NULL AS top_share
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT n_habitantes) AS nunique, COUNT(*) FILTER (WHERE n_habitantes IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE CAST(n_habitantes AS DOUBLE) = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) = MAX(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) END END AS skew, NULL AS top_share
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT n_ptos_interes) AS nunique, COUNT(*) FILTER (WHERE n_ptos_interes IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE CAST(n_ptos_interes AS DOUBLE) = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) = MAX(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) END END AS skew, NULL AS top_share
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'superficie_km2' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT CASE WHEN superficie_km2 = 0 THEN 0.0 WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) AS nunique, COUNT(*) FILTER (WHERE (superficie_km2 IS NULL OR isnan(superficie_km2))) AS n_missing,
       COUNT(*) FILTER (WHERE CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) = MAX(CASE WHEN isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) END END AS skew, NULL AS top_share
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'densidad_hab' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT CASE WHEN densidad_hab = 0 THEN 0.0 WHEN NOT isnan(densidad_hab) THEN densidad_hab END) AS nunique, COUNT(*) FILTER (WHERE (densidad_hab IS NULL OR isnan(densidad_hab))) AS n_missing,
       COUNT(*) FILTER (WHERE CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) = MAX(CASE WHEN isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) END END AS skew, NULL AS top_share
FROM info_distritos
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT id_periodo) AS nunique, COUNT(*) FILTER (WHERE id_periodo IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE CAST(id_periodo AS DOUBLE) = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) = MAX(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) END END AS skew, NULL AS top_share
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT CASE WHEN uf = 0 THEN 0.0 WHEN NOT isnan(uf) THEN uf END) AS nunique, COUNT(*) FILTER (WHERE (uf IS NULL OR isnan(uf))) AS n_missing,
       COUNT(*) FILTER (WHERE CASE WHEN NOT isnan(uf) THEN uf END = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) THEN CASE WHEN NOT isnan(uf) THEN uf END END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) THEN CASE WHEN NOT isnan(uf) THEN uf END END) = MAX(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) THEN CASE WHEN NOT isnan(uf) THEN uf END END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) THEN CASE WHEN NOT isnan(uf) THEN uf END END) END END AS skew, NULL AS top_share
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT CASE WHEN dolar = 0 THEN 0.0 WHEN NOT isnan(dolar) THEN dolar END) AS nunique, COUNT(*) FILTER (WHERE (dolar IS NULL OR isnan(dolar))) AS n_missing,
       COUNT(*) FILTER (WHERE CASE WHEN NOT isnan(dolar) THEN dolar END = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END) = MAX(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END) END END AS skew, NULL AS top_share
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'ipc' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT CASE WHEN ipc = 0 THEN 0.0 WHEN NOT isnan(ipc) THEN ipc END) AS nunique, COUNT(*) FILTER (WHERE (ipc IS NULL OR isnan(ipc))) AS n_missing,
       COUNT(*) FILTER (WHERE CASE WHEN NOT isnan(ipc) THEN ipc END = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) = MAX(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) END END AS skew, NULL AS top_share
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'imacec' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT CASE WHEN imacec = 0 THEN 0.0 WHEN NOT isnan(imacec) THEN imacec END) AS nunique, COUNT(*) FILTER (WHERE (imacec IS NULL OR isnan(imacec))) AS n_missing,
       COUNT(*) FILTER (WHERE CASE WHEN NOT isnan(imacec) THEN imacec END = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) = MAX(CASE WHEN isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) END END AS skew, NULL AS top_share
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'tpm' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT CASE WHEN tpm = 0 THEN 0.0 WHEN NOT isnan(tpm) THEN tpm END) AS nunique, COUNT(*) FILTER (WHERE (tpm IS NULL OR isnan(tpm))) AS n_missing,
       COUNT(*) FILTER (WHERE CASE WHEN NOT isnan(tpm) THEN tpm END = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) = MAX(CASE WHEN isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) END END AS skew, NULL AS top_share
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'tasa_desempleo' AS col, TRUE AS is_num, FALSE AS is_text,
       COUNT(*) AS n_rows, COUNT(DISTINCT CASE WHEN tasa_desempleo = 0 THEN 0.0 WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) AS nunique, COUNT(*) FILTER (WHERE (tasa_desempleo IS NULL OR isnan(tasa_desempleo))) AS n_missing,
       COUNT(*) FILTER (WHERE CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END = 0) AS n_zeros, CASE WHEN COUNT(CASE WHEN isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) >= 3 THEN CASE WHEN MIN(CASE WHEN isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) = MAX(CASE WHEN isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) THEN 0.0 ELSE skewness(CASE WHEN isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) END END AS skew, NULL AS top_share
FROM datos_macro
),
p AS (
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'id_cliente' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_cliente AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_cliente AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_cliente AS DOUBLE)) THEN CAST(id_categoria AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_cliente AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_cliente AS DOUBLE)) THEN CAST(id_categoria AS DOUBLE) END, CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_cliente AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'id_periodo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_categoria AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_categoria AS DOUBLE) END, CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'id_sku_venta' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_categoria AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_sku_venta AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_categoria AS DOUBLE) END, CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_sku_venta AS DOUBLE) END) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'liq_um' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CAST(id_categoria AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CASE WHEN NOT isnan(liq_um) THEN liq_um END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CAST(id_categoria AS DOUBLE) END, CASE WHEN isfinite(CAST(id_categoria AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CASE WHEN NOT isnan(liq_um) THEN liq_um END END) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col_a, 'id_periodo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col_a, 'id_sku_venta' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_sku_venta AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_sku_venta AS DOUBLE) END) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col_a, 'liq_um' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CASE WHEN NOT isnan(liq_um) THEN liq_um END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CASE WHEN NOT isnan(liq_um) THEN liq_um END END) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_periodo' AS col_a, 'id_sku_venta' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_sku_venta AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_sku_venta AS DOUBLE)) THEN CAST(id_sku_venta AS DOUBLE) END) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_periodo' AS col_a, 'liq_um' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CASE WHEN NOT isnan(liq_um) THEN liq_um END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CASE WHEN NOT isnan(liq_um) THEN liq_um END END) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col_a, 'liq_um' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_sku_venta AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_sku_venta AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_sku_venta AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CAST(id_sku_venta AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_sku_venta AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CASE WHEN NOT isnan(liq_um) THEN liq_um END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_sku_venta AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CAST(id_sku_venta AS DOUBLE) END, CASE WHEN isfinite(CAST(id_sku_venta AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(liq_um) THEN liq_um END) THEN CASE WHEN NOT isnan(liq_um) THEN liq_um END END) END AS r
FROM venta_historica
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_cliente' AS col_a, 'id_barrio' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_cliente' AS col_a, 'id_comuna' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_barrio' AS col_a, 'id_comuna' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) END AS r
FROM base_clientes
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'indice_gse' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'n_habitantes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'superficie_km2' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_a, 'n_habitantes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CAST(n_habitantes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CAST(n_habitantes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END, CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END, CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_a, 'superficie_km2' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END, CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(indice_gse) THEN indice_gse END END, CASE WHEN isfinite(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col_a, 'superficie_km2' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CAST(n_habitantes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CAST(n_habitantes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CAST(n_habitantes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CAST(n_habitantes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col_a, 'superficie_km2' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CAST(n_ptos_interes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CAST(n_ptos_interes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'superficie_km2' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END END, CASE WHEN isfinite(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) AND isfinite(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) THEN CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END END) END AS r
FROM info_distritos
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'uf' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(uf) THEN uf END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(uf) THEN uf END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(uf) THEN uf END) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(uf) THEN uf END) THEN CASE WHEN NOT isnan(uf) THEN uf END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(uf) THEN uf END) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(uf) THEN uf END) THEN CASE WHEN NOT isnan(uf) THEN uf END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) THEN CASE WHEN NOT isnan(uf) THEN uf END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) THEN CASE WHEN NOT isnan(uf) THEN uf END END, CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(uf) THEN uf END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(uf) THEN uf END END, CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(uf) THEN uf END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(uf) THEN uf END END, CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(uf) THEN uf END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(uf) THEN uf END END, CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(uf) THEN uf END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(uf) THEN uf END END, CASE WHEN isfinite(CASE WHEN NOT isnan(uf) THEN uf END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END, CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END, CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END, CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(dolar) THEN dolar END END, CASE WHEN isfinite(CASE WHEN NOT isnan(dolar) THEN dolar END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'ipc' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END, CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'ipc' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END, CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'ipc' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(ipc) THEN ipc END END, CASE WHEN isfinite(CASE WHEN NOT isnan(ipc) THEN ipc END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'imacec' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END, CASE WHEN isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) AND isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'imacec' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(imacec) THEN imacec END END, CASE WHEN isfinite(CASE WHEN NOT isnan(imacec) THEN imacec END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'tpm' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END)) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END)) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) > 0
            THEN CORR(CASE WHEN isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tpm) THEN tpm END END, CASE WHEN isfinite(CASE WHEN NOT isnan(tpm) THEN tpm END) AND isfinite(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) THEN CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END END) END AS r
FROM datos_macro
)
SELECT table_name, col, 'constant' AS alert, CAST(NULL AS VARCHAR) AS detail FROM s WHERE nunique = 1
UNION ALL SELECT table_name, col, 'unique', NULL FROM s WHERE nunique = n_rows
UNION ALL SELECT table_name, col, 'high_cardinality', NULL FROM s WHERE is_text AND nunique > 50
UNION ALL SELECT table_name, col, 'missing', NULL FROM s WHERE n_missing > 0
UNION ALL SELECT table_name, col, 'zeros', NULL FROM s WHERE is_num AND n_zeros > 0.1 * n_rows
UNION ALL SELECT table_name, col, 'skewed', NULL FROM s WHERE abs(skew) > 20
UNION ALL SELECT table_name, col, 'imbalance', NULL FROM s WHERE is_text AND top_share > 0.5
UNION ALL SELECT table_name, col_a, 'correlated', col_b FROM p WHERE abs(r) > 0.9
UNION ALL SELECT table_name, col_b, 'correlated', col_a FROM p WHERE abs(r) > 0.9
