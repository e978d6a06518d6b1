-- Up to max(1, 200 // m) outliers per numeric column, ordered by the table key then the value.
(WITH f AS (SELECT quantile_cont(CAST(id_categoria AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_categoria AS DOUBLE), 0.75) AS q3 FROM venta_historica),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_categoria AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_cliente AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_periodo AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_sku_venta AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(liq_um) THEN liq_um END) > 0 AS INTEGER))) AS k FROM venta_historica),
      o AS (SELECT COALESCE(CAST(id_cliente AS VARCHAR), '') || '|' || COALESCE(CAST(id_periodo AS VARCHAR), '') || '|' || COALESCE(CAST(id_sku_venta AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_cliente ASC NULLS FIRST, id_periodo ASC NULLS FIRST, id_sku_venta ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CAST(id_categoria AS DOUBLE) AS v FROM venta_historica), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'venta_historica' AS table_name, 'id_categoria' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CAST(id_cliente AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_cliente AS DOUBLE), 0.75) AS q3 FROM venta_historica),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_categoria AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_cliente AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_periodo AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_sku_venta AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(liq_um) THEN liq_um END) > 0 AS INTEGER))) AS k FROM venta_historica),
      o AS (SELECT COALESCE(CAST(id_cliente AS VARCHAR), '') || '|' || COALESCE(CAST(id_periodo AS VARCHAR), '') || '|' || COALESCE(CAST(id_sku_venta AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_cliente ASC NULLS FIRST, id_periodo ASC NULLS FIRST, id_sku_venta ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CAST(id_cliente AS DOUBLE) AS v FROM venta_historica), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'venta_historica' AS table_name, 'id_cliente' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CAST(id_periodo AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_periodo AS DOUBLE), 0.75) AS q3 FROM venta_historica),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_categoria AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_cliente AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_periodo AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_sku_venta AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(liq_um) THEN liq_um END) > 0 AS INTEGER))) AS k FROM venta_historica),
      o AS (SELECT COALESCE(CAST(id_cliente AS VARCHAR), '') || '|' || COALESCE(CAST(id_periodo AS VARCHAR), '') || '|' || COALESCE(CAST(id_sku_venta AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_cliente ASC NULLS FIRST, id_periodo ASC NULLS FIRST, id_sku_venta ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CAST(id_periodo AS DOUBLE) AS v FROM venta_historica), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'venta_historica' AS table_name, 'id_periodo' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CAST(id_sku_venta AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_sku_venta AS DOUBLE), 0.75) AS q3 FROM venta_historica),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_categoria AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_cliente AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_periodo AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_sku_venta AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(liq_um) THEN liq_um END) > 0 AS INTEGER))) AS k FROM venta_historica),
      o AS (SELECT COALESCE(CAST(id_cliente AS VARCHAR), '') || '|' || COALESCE(CAST(id_periodo AS VARCHAR), '') || '|' || COALESCE(CAST(id_sku_venta AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_cliente ASC NULLS FIRST, id_periodo ASC NULLS FIRST, id_sku_venta ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CAST(id_sku_venta AS DOUBLE) AS v FROM venta_historica), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CASE WHEN NOT isnan(liq_um) THEN liq_um END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(liq_um) THEN liq_um END, 0.75) AS q3 FROM venta_historica),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_categoria AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_cliente AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_periodo AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_sku_venta AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(liq_um) THEN liq_um END) > 0 AS INTEGER))) AS k FROM venta_historica),
      o AS (SELECT COALESCE(CAST(id_cliente AS VARCHAR), '') || '|' || COALESCE(CAST(id_periodo AS VARCHAR), '') || '|' || COALESCE(CAST(id_sku_venta AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_cliente ASC NULLS FIRST, id_periodo ASC NULLS FIRST, id_sku_venta ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CASE WHEN NOT isnan(liq_um) THEN liq_um END AS v FROM venta_historica), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'venta_historica' AS table_name, 'liq_um' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CAST(id_cliente AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_cliente AS DOUBLE), 0.75) AS q3 FROM base_clientes),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_cliente AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_barrio AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_comuna AS DOUBLE)) > 0 AS INTEGER))) AS k FROM base_clientes),
      o AS (SELECT COALESCE(CAST(id_cliente AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_cliente ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CAST(id_cliente AS DOUBLE) AS v FROM base_clientes), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'base_clientes' AS table_name, 'id_cliente' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CAST(id_barrio AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_barrio AS DOUBLE), 0.75) AS q3 FROM base_clientes),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_cliente AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_barrio AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_comuna AS DOUBLE)) > 0 AS INTEGER))) AS k FROM base_clientes),
      o AS (SELECT COALESCE(CAST(id_cliente AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_cliente ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CAST(id_barrio AS DOUBLE) AS v FROM base_clientes), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'base_clientes' AS table_name, 'id_barrio' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CAST(id_comuna AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_comuna AS DOUBLE), 0.75) AS q3 FROM base_clientes),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_cliente AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_barrio AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(id_comuna AS DOUBLE)) > 0 AS INTEGER))) AS k FROM base_clientes),
      o AS (SELECT COALESCE(CAST(id_cliente AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_cliente ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CAST(id_comuna AS DOUBLE) AS v FROM base_clientes), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'base_clientes' AS table_name, 'id_comuna' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CAST(id_barrio AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_barrio AS DOUBLE), 0.75) AS q3 FROM info_distritos),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_barrio AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) > 0 AS INTEGER) + CAST(COUNT(CAST(n_habitantes AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(n_ptos_interes AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) > 0 AS INTEGER))) AS k FROM info_distritos),
      o AS (SELECT COALESCE(CAST(id_barrio AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_barrio ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CAST(id_barrio AS DOUBLE) AS v FROM info_distritos), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'info_distritos' AS table_name, 'id_barrio' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END, 0.75) AS q3 FROM info_distritos),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_barrio AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) > 0 AS INTEGER) + CAST(COUNT(CAST(n_habitantes AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(n_ptos_interes AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) > 0 AS INTEGER))) AS k FROM info_distritos),
      o AS (SELECT COALESCE(CAST(id_barrio AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_barrio ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CASE WHEN NOT isnan(indice_gse) THEN indice_gse END AS v FROM info_distritos), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'info_distritos' AS table_name, 'indice_gse' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CAST(n_habitantes AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(n_habitantes AS DOUBLE), 0.75) AS q3 FROM info_distritos),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_barrio AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) > 0 AS INTEGER) + CAST(COUNT(CAST(n_habitantes AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(n_ptos_interes AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) > 0 AS INTEGER))) AS k FROM info_distritos),
      o AS (SELECT COALESCE(CAST(id_barrio AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_barrio ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CAST(n_habitantes AS DOUBLE) AS v FROM info_distritos), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CAST(n_ptos_interes AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(n_ptos_interes AS DOUBLE), 0.75) AS q3 FROM info_distritos),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_barrio AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) > 0 AS INTEGER) + CAST(COUNT(CAST(n_habitantes AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(n_ptos_interes AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) > 0 AS INTEGER))) AS k FROM info_distritos),
      o AS (SELECT COALESCE(CAST(id_barrio AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_barrio ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CAST(n_ptos_interes AS DOUBLE) AS v FROM info_distritos), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END, 0.75) AS q3 FROM info_distritos),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_barrio AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) > 0 AS INTEGER) + CAST(COUNT(CAST(n_habitantes AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(n_ptos_interes AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) > 0 AS INTEGER))) AS k FROM info_distritos),
      o AS (SELECT COALESCE(CAST(id_barrio AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_barrio ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END AS v FROM info_distritos), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'info_distritos' AS table_name, 'superficie_km2' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END, 0.75) AS q3 FROM info_distritos),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_barrio AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END) > 0 AS INTEGER) + CAST(COUNT(CAST(n_habitantes AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CAST(n_ptos_interes AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END) > 0 AS INTEGER))) AS k FROM info_distritos),
      o AS (SELECT COALESCE(CAST(id_barrio AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_barrio ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END AS v FROM info_distritos), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'info_distritos' AS table_name, 'densidad_hab' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CAST(id_periodo AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_periodo AS DOUBLE), 0.75) AS q3 FROM datos_macro),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_periodo AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(uf) THEN uf END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(dolar) THEN dolar END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(ipc) THEN ipc END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(imacec) THEN imacec END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tpm) THEN tpm END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) > 0 AS INTEGER))) AS k FROM datos_macro),
      o AS (SELECT COALESCE(CAST(id_periodo AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_periodo ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CAST(id_periodo AS DOUBLE) AS v FROM datos_macro), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'datos_macro' AS table_name, 'id_periodo' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CASE WHEN NOT isnan(uf) THEN uf END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(uf) THEN uf END, 0.75) AS q3 FROM datos_macro),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_periodo AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(uf) THEN uf END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(dolar) THEN dolar END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(ipc) THEN ipc END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(imacec) THEN imacec END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tpm) THEN tpm END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) > 0 AS INTEGER))) AS k FROM datos_macro),
      o AS (SELECT COALESCE(CAST(id_periodo AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_periodo ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CASE WHEN NOT isnan(uf) THEN uf END AS v FROM datos_macro), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'datos_macro' AS table_name, 'uf' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CASE WHEN NOT isnan(dolar) THEN dolar END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(dolar) THEN dolar END, 0.75) AS q3 FROM datos_macro),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_periodo AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(uf) THEN uf END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(dolar) THEN dolar END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(ipc) THEN ipc END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(imacec) THEN imacec END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tpm) THEN tpm END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) > 0 AS INTEGER))) AS k FROM datos_macro),
      o AS (SELECT COALESCE(CAST(id_periodo AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_periodo ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CASE WHEN NOT isnan(dolar) THEN dolar END AS v FROM datos_macro), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'datos_macro' AS table_name, 'dolar' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CASE WHEN NOT isnan(ipc) THEN ipc END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(ipc) THEN ipc END, 0.75) AS q3 FROM datos_macro),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_periodo AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(uf) THEN uf END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(dolar) THEN dolar END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(ipc) THEN ipc END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(imacec) THEN imacec END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tpm) THEN tpm END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) > 0 AS INTEGER))) AS k FROM datos_macro),
      o AS (SELECT COALESCE(CAST(id_periodo AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_periodo ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CASE WHEN NOT isnan(ipc) THEN ipc END AS v FROM datos_macro), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'datos_macro' AS table_name, 'ipc' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CASE WHEN NOT isnan(imacec) THEN imacec END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(imacec) THEN imacec END, 0.75) AS q3 FROM datos_macro),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_periodo AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(uf) THEN uf END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(dolar) THEN dolar END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(ipc) THEN ipc END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(imacec) THEN imacec END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tpm) THEN tpm END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) > 0 AS INTEGER))) AS k FROM datos_macro),
      o AS (SELECT COALESCE(CAST(id_periodo AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_periodo ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CASE WHEN NOT isnan(imacec) THEN imacec END AS v FROM datos_macro), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'datos_macro' AS table_name, 'imacec' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CASE WHEN NOT isnan(tpm) THEN tpm END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(tpm) THEN tpm END, 0.75) AS q3 FROM datos_macro),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_periodo AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(uf) THEN uf END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(dolar) THEN dolar END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(ipc) THEN ipc END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(imacec) THEN imacec END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tpm) THEN tpm END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) > 0 AS INTEGER))) AS k FROM datos_macro),
      o AS (SELECT COALESCE(CAST(id_periodo AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_periodo ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CASE WHEN NOT isnan(tpm) THEN tpm END AS v FROM datos_macro), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'datos_macro' AS table_name, 'tpm' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
UNION ALL
(WITH f AS (SELECT quantile_cont(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END, 0.75) AS q3 FROM datos_macro),
      k AS (SELECT GREATEST(1, 200 // (CAST(COUNT(CAST(id_periodo AS DOUBLE)) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(uf) THEN uf END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(dolar) THEN dolar END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(ipc) THEN ipc END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(imacec) THEN imacec END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tpm) THEN tpm END) > 0 AS INTEGER) + CAST(COUNT(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) > 0 AS INTEGER))) AS k FROM datos_macro),
      o AS (SELECT COALESCE(CAST(id_periodo AS VARCHAR), '') AS row_key, v,
                   ROW_NUMBER() OVER (ORDER BY id_periodo ASC NULLS FIRST, v ASC) AS rank
            FROM (SELECT *, CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END AS v FROM datos_macro), f
            WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))
 SELECT 'datos_macro' AS table_name, 'tasa_desempleo' AS col, CAST(rank AS INTEGER) AS rank, row_key, v AS value
 FROM o, k WHERE rank <= k.k)
