-- Five smallest and largest distinct values per numeric column.
SELECT * FROM (
(SELECT 'venta_historica' AS table_name, 'id_categoria' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_categoria AS DOUBLE) AS v, COUNT(*) AS n FROM venta_historica WHERE CAST(id_categoria AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'id_categoria' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_categoria AS DOUBLE) AS v, COUNT(*) AS n FROM venta_historica WHERE CAST(id_categoria AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'id_cliente' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_cliente AS DOUBLE) AS v, COUNT(*) AS n FROM venta_historica WHERE CAST(id_cliente AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'id_cliente' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_cliente AS DOUBLE) AS v, COUNT(*) AS n FROM venta_historica WHERE CAST(id_cliente AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'id_periodo' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_periodo AS DOUBLE) AS v, COUNT(*) AS n FROM venta_historica WHERE CAST(id_periodo AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'id_periodo' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_periodo AS DOUBLE) AS v, COUNT(*) AS n FROM venta_historica WHERE CAST(id_periodo AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_sku_venta AS DOUBLE) AS v, COUNT(*) AS n FROM venta_historica WHERE CAST(id_sku_venta AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_sku_venta AS DOUBLE) AS v, COUNT(*) AS n FROM venta_historica WHERE CAST(id_sku_venta AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'liq_um' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(liq_um) THEN liq_um END AS v, COUNT(*) AS n FROM venta_historica WHERE CASE WHEN NOT isnan(liq_um) THEN liq_um END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'liq_um' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(liq_um) THEN liq_um END AS v, COUNT(*) AS n FROM venta_historica WHERE CASE WHEN NOT isnan(liq_um) THEN liq_um END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'base_clientes' AS table_name, 'id_cliente' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_cliente AS DOUBLE) AS v, COUNT(*) AS n FROM base_clientes WHERE CAST(id_cliente AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'base_clientes' AS table_name, 'id_cliente' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_cliente AS DOUBLE) AS v, COUNT(*) AS n FROM base_clientes WHERE CAST(id_cliente AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'base_clientes' AS table_name, 'id_barrio' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_barrio AS DOUBLE) AS v, COUNT(*) AS n FROM base_clientes WHERE CAST(id_barrio AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'base_clientes' AS table_name, 'id_barrio' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_barrio AS DOUBLE) AS v, COUNT(*) AS n FROM base_clientes WHERE CAST(id_barrio AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'base_clientes' AS table_name, 'id_comuna' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_comuna AS DOUBLE) AS v, COUNT(*) AS n FROM base_clientes WHERE CAST(id_comuna AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'base_clientes' AS table_name, 'id_comuna' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_comuna AS DOUBLE) AS v, COUNT(*) AS n FROM base_clientes WHERE CAST(id_comuna AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'id_barrio' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_barrio AS DOUBLE) AS v, COUNT(*) AS n FROM info_distritos WHERE CAST(id_barrio AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'id_barrio' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_barrio AS DOUBLE) AS v, COUNT(*) AS n FROM info_distritos WHERE CAST(id_barrio AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'indice_gse' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(indice_gse) THEN indice_gse END AS v, COUNT(*) AS n FROM info_distritos WHERE CASE WHEN NOT isnan(indice_gse) THEN indice_gse END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'indice_gse' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(indice_gse) THEN indice_gse END AS v, COUNT(*) AS n FROM info_distritos WHERE CASE WHEN NOT isnan(indice_gse) THEN indice_gse END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(n_habitantes AS DOUBLE) AS v, COUNT(*) AS n FROM info_distritos WHERE CAST(n_habitantes AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(n_habitantes AS DOUBLE) AS v, COUNT(*) AS n FROM info_distritos WHERE CAST(n_habitantes AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(n_ptos_interes AS DOUBLE) AS v, COUNT(*) AS n FROM info_distritos WHERE CAST(n_ptos_interes AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(n_ptos_interes AS DOUBLE) AS v, COUNT(*) AS n FROM info_distritos WHERE CAST(n_ptos_interes AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'superficie_km2' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END AS v, COUNT(*) AS n FROM info_distritos WHERE CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'superficie_km2' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END AS v, COUNT(*) AS n FROM info_distritos WHERE CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'densidad_hab' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END AS v, COUNT(*) AS n FROM info_distritos WHERE CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'densidad_hab' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END AS v, COUNT(*) AS n FROM info_distritos WHERE CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'id_periodo' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_periodo AS DOUBLE) AS v, COUNT(*) AS n FROM datos_macro WHERE CAST(id_periodo AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'id_periodo' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CAST(id_periodo AS DOUBLE) AS v, COUNT(*) AS n FROM datos_macro WHERE CAST(id_periodo AS DOUBLE) IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'uf' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(uf) THEN uf END AS v, COUNT(*) AS n FROM datos_macro WHERE CASE WHEN NOT isnan(uf) THEN uf END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'uf' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(uf) THEN uf END AS v, COUNT(*) AS n FROM datos_macro WHERE CASE WHEN NOT isnan(uf) THEN uf END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'dolar' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(dolar) THEN dolar END AS v, COUNT(*) AS n FROM datos_macro WHERE CASE WHEN NOT isnan(dolar) THEN dolar END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'dolar' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(dolar) THEN dolar END AS v, COUNT(*) AS n FROM datos_macro WHERE CASE WHEN NOT isnan(dolar) THEN dolar END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'ipc' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(ipc) THEN ipc END AS v, COUNT(*) AS n FROM datos_macro WHERE CASE WHEN NOT isnan(ipc) THEN ipc END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'ipc' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(ipc) THEN ipc END AS v, COUNT(*) AS n FROM datos_macro WHERE CASE WHEN NOT isnan(ipc) THEN ipc END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'imacec' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(imacec) THEN imacec END AS v, COUNT(*) AS n FROM datos_macro WHERE CASE WHEN NOT isnan(imacec) THEN imacec END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'imacec' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(imacec) THEN imacec END AS v, COUNT(*) AS n FROM datos_macro WHERE CASE WHEN NOT isnan(imacec) THEN imacec END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'tpm' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(tpm) THEN tpm END AS v, COUNT(*) AS n FROM datos_macro WHERE CASE WHEN NOT isnan(tpm) THEN tpm END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'tpm' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(tpm) THEN tpm END AS v, COUNT(*) AS n FROM datos_macro WHERE CASE WHEN NOT isnan(tpm) THEN tpm END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'tasa_desempleo' AS col, 'min' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END AS v, COUNT(*) AS n FROM datos_macro WHERE CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'tasa_desempleo' AS col, 'max' AS "end",
       CAST(ROW_NUMBER() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v AS value, n AS count
FROM (SELECT CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END AS v, COUNT(*) AS n FROM datos_macro WHERE CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END IS NOT NULL GROUP BY 1)
QUALIFY rank <= 5))
