-- count, mean, sample deviation, extremes and exact quartiles per numeric column.
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CAST(id_categoria AS DOUBLE) AS v FROM venta_historica)
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CAST(id_cliente AS DOUBLE) AS v FROM venta_historica)
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_periodo' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CAST(id_periodo AS DOUBLE) AS v FROM venta_historica)
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CAST(id_sku_venta AS DOUBLE) AS v FROM venta_historica)
UNION ALL
SELECT 'venta_historica' AS table_name, 'liq_um' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CASE WHEN NOT isnan(liq_um) THEN liq_um END AS v FROM venta_historica)
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_cliente' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CAST(id_cliente AS DOUBLE) AS v FROM base_clientes)
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_barrio' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CAST(id_barrio AS DOUBLE) AS v FROM base_clientes)
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_comuna' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CAST(id_comuna AS DOUBLE) AS v FROM base_clientes)
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CAST(id_barrio AS DOUBLE) AS v FROM info_distritos)
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CASE WHEN NOT isnan(indice_gse) THEN indice_gse END AS v FROM info_distritos)
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CAST(n_habitantes AS DOUBLE) AS v FROM info_distritos)
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CAST(n_ptos_interes AS DOUBLE) AS v FROM info_distritos)
UNION ALL
SELECT 'info_distritos' AS table_name, 'superficie_km2' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END AS v FROM info_distritos)
UNION ALL
SELECT 'info_distritos' AS table_name, 'densidad_hab' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END AS v FROM info_distritos)
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CAST(id_periodo AS DOUBLE) AS v FROM datos_macro)
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CASE WHEN NOT isnan(uf) THEN uf END AS v FROM datos_macro)
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CASE WHEN NOT isnan(dolar) THEN dolar END AS v FROM datos_macro)
UNION ALL
SELECT 'datos_macro' AS table_name, 'ipc' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CASE WHEN NOT isnan(ipc) THEN ipc END AS v FROM datos_macro)
UNION ALL
SELECT 'datos_macro' AS table_name, 'imacec' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CASE WHEN NOT isnan(imacec) THEN imacec END AS v FROM datos_macro)
UNION ALL
SELECT 'datos_macro' AS table_name, 'tpm' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CASE WHEN NOT isnan(tpm) THEN tpm END AS v FROM datos_macro)
UNION ALL
SELECT 'datos_macro' AS table_name, 'tasa_desempleo' AS col, COUNT(v) AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean,
       CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std, CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q25,
       CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS q50, CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q75, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max
FROM (SELECT CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END AS v FROM datos_macro)
