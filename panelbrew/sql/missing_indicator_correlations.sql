-- Correlation of the null indicators of every column pair.
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'id_cliente' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_categoria IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(id_cliente IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_categoria IS NULL AS DOUBLE), CAST(id_cliente IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'id_periodo' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_categoria IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(id_periodo IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_categoria IS NULL AS DOUBLE), CAST(id_periodo IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'tipo_mix' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_categoria IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(tipo_mix IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_categoria IS NULL AS DOUBLE), CAST(tipo_mix IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'id_sku_venta' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_categoria IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(id_sku_venta IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_categoria IS NULL AS DOUBLE), CAST(id_sku_venta IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'liq_um' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_categoria IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((liq_um IS NULL OR isnan(liq_um)) AS DOUBLE)) > 0 THEN CORR(CAST(id_categoria IS NULL AS DOUBLE), CAST((liq_um IS NULL OR isnan(liq_um)) AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'fecha_carga' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_categoria IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(fecha_carga IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_categoria IS NULL AS DOUBLE), CAST(fecha_carga IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col_a, 'id_periodo' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_cliente IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(id_periodo IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_cliente IS NULL AS DOUBLE), CAST(id_periodo IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col_a, 'tipo_mix' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_cliente IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(tipo_mix IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_cliente IS NULL AS DOUBLE), CAST(tipo_mix IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col_a, 'id_sku_venta' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_cliente IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(id_sku_venta IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_cliente IS NULL AS DOUBLE), CAST(id_sku_venta IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col_a, 'liq_um' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_cliente IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((liq_um IS NULL OR isnan(liq_um)) AS DOUBLE)) > 0 THEN CORR(CAST(id_cliente IS NULL AS DOUBLE), CAST((liq_um IS NULL OR isnan(liq_um)) AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col_a, 'fecha_carga' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_cliente IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(fecha_carga IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_cliente IS NULL AS DOUBLE), CAST(fecha_carga IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_periodo' AS col_a, 'tipo_mix' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_periodo IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(tipo_mix IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_periodo IS NULL AS DOUBLE), CAST(tipo_mix IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_periodo' AS col_a, 'id_sku_venta' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_periodo IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(id_sku_venta IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_periodo IS NULL AS DOUBLE), CAST(id_sku_venta IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_periodo' AS col_a, 'liq_um' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_periodo IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((liq_um IS NULL OR isnan(liq_um)) AS DOUBLE)) > 0 THEN CORR(CAST(id_periodo IS NULL AS DOUBLE), CAST((liq_um IS NULL OR isnan(liq_um)) AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_periodo' AS col_a, 'fecha_carga' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_periodo IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(fecha_carga IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_periodo IS NULL AS DOUBLE), CAST(fecha_carga IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'tipo_mix' AS col_a, 'id_sku_venta' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(tipo_mix IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(id_sku_venta IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(tipo_mix IS NULL AS DOUBLE), CAST(id_sku_venta IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'tipo_mix' AS col_a, 'liq_um' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(tipo_mix IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((liq_um IS NULL OR isnan(liq_um)) AS DOUBLE)) > 0 THEN CORR(CAST(tipo_mix IS NULL AS DOUBLE), CAST((liq_um IS NULL OR isnan(liq_um)) AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'tipo_mix' AS col_a, 'fecha_carga' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(tipo_mix IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(fecha_carga IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(tipo_mix IS NULL AS DOUBLE), CAST(fecha_carga IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col_a, 'liq_um' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_sku_venta IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((liq_um IS NULL OR isnan(liq_um)) AS DOUBLE)) > 0 THEN CORR(CAST(id_sku_venta IS NULL AS DOUBLE), CAST((liq_um IS NULL OR isnan(liq_um)) AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col_a, 'fecha_carga' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_sku_venta IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(fecha_carga IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_sku_venta IS NULL AS DOUBLE), CAST(fecha_carga IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'venta_historica' AS table_name, 'liq_um' AS col_a, 'fecha_carga' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((liq_um IS NULL OR isnan(liq_um)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(fecha_carga IS NULL AS DOUBLE)) > 0 THEN CORR(CAST((liq_um IS NULL OR isnan(liq_um)) AS DOUBLE), CAST(fecha_carga IS NULL AS DOUBLE)) END AS r
FROM venta_historica
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_cliente' AS col_a, 'id_barrio' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_cliente IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(id_barrio IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_cliente IS NULL AS DOUBLE), CAST(id_barrio IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_cliente' AS col_a, 'id_comuna' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_cliente IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(id_comuna IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_cliente IS NULL AS DOUBLE), CAST(id_comuna IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_cliente' AS col_a, 'segmento' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_cliente IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(segmento IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_cliente IS NULL AS DOUBLE), CAST(segmento IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_cliente' AS col_a, 'canal' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_cliente IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(canal IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_cliente IS NULL AS DOUBLE), CAST(canal IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_cliente' AS col_a, 'descr_flag_patente' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_cliente IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(descr_flag_patente IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_cliente IS NULL AS DOUBLE), CAST(descr_flag_patente IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_barrio' AS col_a, 'id_comuna' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_barrio IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(id_comuna IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_barrio IS NULL AS DOUBLE), CAST(id_comuna IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_barrio' AS col_a, 'segmento' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_barrio IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(segmento IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_barrio IS NULL AS DOUBLE), CAST(segmento IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_barrio' AS col_a, 'canal' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_barrio IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(canal IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_barrio IS NULL AS DOUBLE), CAST(canal IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_barrio' AS col_a, 'descr_flag_patente' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_barrio IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(descr_flag_patente IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_barrio IS NULL AS DOUBLE), CAST(descr_flag_patente IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_comuna' AS col_a, 'segmento' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_comuna IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(segmento IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_comuna IS NULL AS DOUBLE), CAST(segmento IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_comuna' AS col_a, 'canal' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_comuna IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(canal IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_comuna IS NULL AS DOUBLE), CAST(canal IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_comuna' AS col_a, 'descr_flag_patente' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_comuna IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(descr_flag_patente IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_comuna IS NULL AS DOUBLE), CAST(descr_flag_patente IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'segmento' AS col_a, 'canal' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(segmento IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(canal IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(segmento IS NULL AS DOUBLE), CAST(canal IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'segmento' AS col_a, 'descr_flag_patente' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(segmento IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(descr_flag_patente IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(segmento IS NULL AS DOUBLE), CAST(descr_flag_patente IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'canal' AS col_a, 'descr_flag_patente' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(canal IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(descr_flag_patente IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(canal IS NULL AS DOUBLE), CAST(descr_flag_patente IS NULL AS DOUBLE)) END AS r
FROM base_clientes
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'indice_gse' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_barrio IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((indice_gse IS NULL OR isnan(indice_gse)) AS DOUBLE)) > 0 THEN CORR(CAST(id_barrio IS NULL AS DOUBLE), CAST((indice_gse IS NULL OR isnan(indice_gse)) AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'n_habitantes' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_barrio IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(n_habitantes IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_barrio IS NULL AS DOUBLE), CAST(n_habitantes IS NULL AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'n_ptos_interes' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_barrio IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(n_ptos_interes IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(id_barrio IS NULL AS DOUBLE), CAST(n_ptos_interes IS NULL AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'superficie_km2' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_barrio IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((superficie_km2 IS NULL OR isnan(superficie_km2)) AS DOUBLE)) > 0 THEN CORR(CAST(id_barrio IS NULL AS DOUBLE), CAST((superficie_km2 IS NULL OR isnan(superficie_km2)) AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'densidad_hab' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_barrio IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((densidad_hab IS NULL OR isnan(densidad_hab)) AS DOUBLE)) > 0 THEN CORR(CAST(id_barrio IS NULL AS DOUBLE), CAST((densidad_hab IS NULL OR isnan(densidad_hab)) AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_a, 'n_habitantes' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((indice_gse IS NULL OR isnan(indice_gse)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(n_habitantes IS NULL AS DOUBLE)) > 0 THEN CORR(CAST((indice_gse IS NULL OR isnan(indice_gse)) AS DOUBLE), CAST(n_habitantes IS NULL AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_a, 'n_ptos_interes' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((indice_gse IS NULL OR isnan(indice_gse)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(n_ptos_interes IS NULL AS DOUBLE)) > 0 THEN CORR(CAST((indice_gse IS NULL OR isnan(indice_gse)) AS DOUBLE), CAST(n_ptos_interes IS NULL AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_a, 'superficie_km2' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((indice_gse IS NULL OR isnan(indice_gse)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((superficie_km2 IS NULL OR isnan(superficie_km2)) AS DOUBLE)) > 0 THEN CORR(CAST((indice_gse IS NULL OR isnan(indice_gse)) AS DOUBLE), CAST((superficie_km2 IS NULL OR isnan(superficie_km2)) AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_a, 'densidad_hab' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((indice_gse IS NULL OR isnan(indice_gse)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((densidad_hab IS NULL OR isnan(densidad_hab)) AS DOUBLE)) > 0 THEN CORR(CAST((indice_gse IS NULL OR isnan(indice_gse)) AS DOUBLE), CAST((densidad_hab IS NULL OR isnan(densidad_hab)) AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col_a, 'n_ptos_interes' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(n_habitantes IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(n_ptos_interes IS NULL AS DOUBLE)) > 0 THEN CORR(CAST(n_habitantes IS NULL AS DOUBLE), CAST(n_ptos_interes IS NULL AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col_a, 'superficie_km2' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(n_habitantes IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((superficie_km2 IS NULL OR isnan(superficie_km2)) AS DOUBLE)) > 0 THEN CORR(CAST(n_habitantes IS NULL AS DOUBLE), CAST((superficie_km2 IS NULL OR isnan(superficie_km2)) AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col_a, 'densidad_hab' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(n_habitantes IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((densidad_hab IS NULL OR isnan(densidad_hab)) AS DOUBLE)) > 0 THEN CORR(CAST(n_habitantes IS NULL AS DOUBLE), CAST((densidad_hab IS NULL OR isnan(densidad_hab)) AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col_a, 'superficie_km2' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(n_ptos_interes IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((superficie_km2 IS NULL OR isnan(superficie_km2)) AS DOUBLE)) > 0 THEN CORR(CAST(n_ptos_interes IS NULL AS DOUBLE), CAST((superficie_km2 IS NULL OR isnan(superficie_km2)) AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col_a, 'densidad_hab' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(n_ptos_interes IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((densidad_hab IS NULL OR isnan(densidad_hab)) AS DOUBLE)) > 0 THEN CORR(CAST(n_ptos_interes IS NULL AS DOUBLE), CAST((densidad_hab IS NULL OR isnan(densidad_hab)) AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'info_distritos' AS table_name, 'superficie_km2' AS col_a, 'densidad_hab' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((superficie_km2 IS NULL OR isnan(superficie_km2)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((densidad_hab IS NULL OR isnan(densidad_hab)) AS DOUBLE)) > 0 THEN CORR(CAST((superficie_km2 IS NULL OR isnan(superficie_km2)) AS DOUBLE), CAST((densidad_hab IS NULL OR isnan(densidad_hab)) AS DOUBLE)) END AS r
FROM info_distritos
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'uf' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_periodo IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((uf IS NULL OR isnan(uf)) AS DOUBLE)) > 0 THEN CORR(CAST(id_periodo IS NULL AS DOUBLE), CAST((uf IS NULL OR isnan(uf)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'dolar' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_periodo IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((dolar IS NULL OR isnan(dolar)) AS DOUBLE)) > 0 THEN CORR(CAST(id_periodo IS NULL AS DOUBLE), CAST((dolar IS NULL OR isnan(dolar)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'ipc' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_periodo IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((ipc IS NULL OR isnan(ipc)) AS DOUBLE)) > 0 THEN CORR(CAST(id_periodo IS NULL AS DOUBLE), CAST((ipc IS NULL OR isnan(ipc)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'imacec' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_periodo IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((imacec IS NULL OR isnan(imacec)) AS DOUBLE)) > 0 THEN CORR(CAST(id_periodo IS NULL AS DOUBLE), CAST((imacec IS NULL OR isnan(imacec)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'tpm' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_periodo IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((tpm IS NULL OR isnan(tpm)) AS DOUBLE)) > 0 THEN CORR(CAST(id_periodo IS NULL AS DOUBLE), CAST((tpm IS NULL OR isnan(tpm)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'tasa_desempleo' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST(id_periodo IS NULL AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((tasa_desempleo IS NULL OR isnan(tasa_desempleo)) AS DOUBLE)) > 0 THEN CORR(CAST(id_periodo IS NULL AS DOUBLE), CAST((tasa_desempleo IS NULL OR isnan(tasa_desempleo)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'dolar' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((uf IS NULL OR isnan(uf)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((dolar IS NULL OR isnan(dolar)) AS DOUBLE)) > 0 THEN CORR(CAST((uf IS NULL OR isnan(uf)) AS DOUBLE), CAST((dolar IS NULL OR isnan(dolar)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'ipc' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((uf IS NULL OR isnan(uf)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((ipc IS NULL OR isnan(ipc)) AS DOUBLE)) > 0 THEN CORR(CAST((uf IS NULL OR isnan(uf)) AS DOUBLE), CAST((ipc IS NULL OR isnan(ipc)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'imacec' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((uf IS NULL OR isnan(uf)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((imacec IS NULL OR isnan(imacec)) AS DOUBLE)) > 0 THEN CORR(CAST((uf IS NULL OR isnan(uf)) AS DOUBLE), CAST((imacec IS NULL OR isnan(imacec)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'tpm' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((uf IS NULL OR isnan(uf)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((tpm IS NULL OR isnan(tpm)) AS DOUBLE)) > 0 THEN CORR(CAST((uf IS NULL OR isnan(uf)) AS DOUBLE), CAST((tpm IS NULL OR isnan(tpm)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'tasa_desempleo' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((uf IS NULL OR isnan(uf)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((tasa_desempleo IS NULL OR isnan(tasa_desempleo)) AS DOUBLE)) > 0 THEN CORR(CAST((uf IS NULL OR isnan(uf)) AS DOUBLE), CAST((tasa_desempleo IS NULL OR isnan(tasa_desempleo)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col_a, 'ipc' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((dolar IS NULL OR isnan(dolar)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((ipc IS NULL OR isnan(ipc)) AS DOUBLE)) > 0 THEN CORR(CAST((dolar IS NULL OR isnan(dolar)) AS DOUBLE), CAST((ipc IS NULL OR isnan(ipc)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col_a, 'imacec' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((dolar IS NULL OR isnan(dolar)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((imacec IS NULL OR isnan(imacec)) AS DOUBLE)) > 0 THEN CORR(CAST((dolar IS NULL OR isnan(dolar)) AS DOUBLE), CAST((imacec IS NULL OR isnan(imacec)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col_a, 'tpm' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((dolar IS NULL OR isnan(dolar)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((tpm IS NULL OR isnan(tpm)) AS DOUBLE)) > 0 THEN CORR(CAST((dolar IS NULL OR isnan(dolar)) AS DOUBLE), CAST((tpm IS NULL OR isnan(tpm)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col_a, 'tasa_desempleo' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((dolar IS NULL OR isnan(dolar)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((tasa_desempleo IS NULL OR isnan(tasa_desempleo)) AS DOUBLE)) > 0 THEN CORR(CAST((dolar IS NULL OR isnan(dolar)) AS DOUBLE), CAST((tasa_desempleo IS NULL OR isnan(tasa_desempleo)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'ipc' AS col_a, 'imacec' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((ipc IS NULL OR isnan(ipc)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((imacec IS NULL OR isnan(imacec)) AS DOUBLE)) > 0 THEN CORR(CAST((ipc IS NULL OR isnan(ipc)) AS DOUBLE), CAST((imacec IS NULL OR isnan(imacec)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'ipc' AS col_a, 'tpm' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((ipc IS NULL OR isnan(ipc)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((tpm IS NULL OR isnan(tpm)) AS DOUBLE)) > 0 THEN CORR(CAST((ipc IS NULL OR isnan(ipc)) AS DOUBLE), CAST((tpm IS NULL OR isnan(tpm)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'ipc' AS col_a, 'tasa_desempleo' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((ipc IS NULL OR isnan(ipc)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((tasa_desempleo IS NULL OR isnan(tasa_desempleo)) AS DOUBLE)) > 0 THEN CORR(CAST((ipc IS NULL OR isnan(ipc)) AS DOUBLE), CAST((tasa_desempleo IS NULL OR isnan(tasa_desempleo)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'imacec' AS col_a, 'tpm' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((imacec IS NULL OR isnan(imacec)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((tpm IS NULL OR isnan(tpm)) AS DOUBLE)) > 0 THEN CORR(CAST((imacec IS NULL OR isnan(imacec)) AS DOUBLE), CAST((tpm IS NULL OR isnan(tpm)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'imacec' AS col_a, 'tasa_desempleo' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((imacec IS NULL OR isnan(imacec)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((tasa_desempleo IS NULL OR isnan(tasa_desempleo)) AS DOUBLE)) > 0 THEN CORR(CAST((imacec IS NULL OR isnan(imacec)) AS DOUBLE), CAST((tasa_desempleo IS NULL OR isnan(tasa_desempleo)) AS DOUBLE)) END AS r
FROM datos_macro
UNION ALL
SELECT 'datos_macro' AS table_name, 'tpm' AS col_a, 'tasa_desempleo' AS col_b,
       CASE WHEN STDDEV_SAMP(CAST((tpm IS NULL OR isnan(tpm)) AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST((tasa_desempleo IS NULL OR isnan(tasa_desempleo)) AS DOUBLE)) > 0 THEN CORR(CAST((tpm IS NULL OR isnan(tpm)) AS DOUBLE), CAST((tasa_desempleo IS NULL OR isnan(tasa_desempleo)) AS DOUBLE)) END AS r
FROM datos_macro
