-- Spearman rho of every numeric pair: Pearson of average ranks over the pair's finite rows.
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_categoria AS DOUBLE) AS x, CAST(id_cliente AS DOUBLE) AS y FROM venta_historica) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'id_cliente' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_categoria AS DOUBLE) AS x, CAST(id_periodo AS DOUBLE) AS y FROM venta_historica) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'id_periodo' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_categoria AS DOUBLE) AS x, CAST(id_sku_venta AS DOUBLE) AS y FROM venta_historica) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'id_sku_venta' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_categoria AS DOUBLE) AS x, CASE WHEN NOT isnan(liq_um) THEN liq_um END AS y FROM venta_historica) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'venta_historica' AS table_name, 'id_categoria' AS col_a, 'liq_um' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_cliente AS DOUBLE) AS x, CAST(id_periodo AS DOUBLE) AS y FROM venta_historica) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'venta_historica' AS table_name, 'id_cliente' AS col_a, 'id_periodo' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_cliente AS DOUBLE) AS x, CAST(id_sku_venta AS DOUBLE) AS y FROM venta_historica) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'venta_historica' AS table_name, 'id_cliente' AS col_a, 'id_sku_venta' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_cliente AS DOUBLE) AS x, CASE WHEN NOT isnan(liq_um) THEN liq_um END AS y FROM venta_historica) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'venta_historica' AS table_name, 'id_cliente' AS col_a, 'liq_um' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_periodo AS DOUBLE) AS x, CAST(id_sku_venta AS DOUBLE) AS y FROM venta_historica) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'venta_historica' AS table_name, 'id_periodo' AS col_a, 'id_sku_venta' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_periodo AS DOUBLE) AS x, CASE WHEN NOT isnan(liq_um) THEN liq_um END AS y FROM venta_historica) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'venta_historica' AS table_name, 'id_periodo' AS col_a, 'liq_um' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_sku_venta AS DOUBLE) AS x, CASE WHEN NOT isnan(liq_um) THEN liq_um END AS y FROM venta_historica) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col_a, 'liq_um' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_cliente AS DOUBLE) AS x, CAST(id_barrio AS DOUBLE) AS y FROM base_clientes) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'base_clientes' AS table_name, 'id_cliente' AS col_a, 'id_barrio' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_cliente AS DOUBLE) AS x, CAST(id_comuna AS DOUBLE) AS y FROM base_clientes) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'base_clientes' AS table_name, 'id_cliente' AS col_a, 'id_comuna' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_barrio AS DOUBLE) AS x, CAST(id_comuna AS DOUBLE) AS y FROM base_clientes) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'base_clientes' AS table_name, 'id_barrio' AS col_a, 'id_comuna' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_barrio AS DOUBLE) AS x, CASE WHEN NOT isnan(indice_gse) THEN indice_gse END AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'indice_gse' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_barrio AS DOUBLE) AS x, CAST(n_habitantes AS DOUBLE) AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'n_habitantes' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_barrio AS DOUBLE) AS x, CAST(n_ptos_interes AS DOUBLE) AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_barrio AS DOUBLE) AS x, CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'superficie_km2' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_barrio AS DOUBLE) AS x, CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'id_barrio' AS col_a, 'densidad_hab' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(indice_gse) THEN indice_gse END AS x, CAST(n_habitantes AS DOUBLE) AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_a, 'n_habitantes' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(indice_gse) THEN indice_gse END AS x, CAST(n_ptos_interes AS DOUBLE) AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(indice_gse) THEN indice_gse END AS x, CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_a, 'superficie_km2' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(indice_gse) THEN indice_gse END AS x, CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'indice_gse' AS col_a, 'densidad_hab' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(n_habitantes AS DOUBLE) AS x, CAST(n_ptos_interes AS DOUBLE) AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(n_habitantes AS DOUBLE) AS x, CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col_a, 'superficie_km2' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(n_habitantes AS DOUBLE) AS x, CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col_a, 'densidad_hab' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(n_ptos_interes AS DOUBLE) AS x, CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col_a, 'superficie_km2' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(n_ptos_interes AS DOUBLE) AS x, CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col_a, 'densidad_hab' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END AS x, CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END AS y FROM info_distritos) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'info_distritos' AS table_name, 'superficie_km2' AS col_a, 'densidad_hab' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_periodo AS DOUBLE) AS x, CASE WHEN NOT isnan(uf) THEN uf END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'uf' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_periodo AS DOUBLE) AS x, CASE WHEN NOT isnan(dolar) THEN dolar END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'dolar' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_periodo AS DOUBLE) AS x, CASE WHEN NOT isnan(ipc) THEN ipc END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'ipc' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_periodo AS DOUBLE) AS x, CASE WHEN NOT isnan(imacec) THEN imacec END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'imacec' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_periodo AS DOUBLE) AS x, CASE WHEN NOT isnan(tpm) THEN tpm END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'tpm' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CAST(id_periodo AS DOUBLE) AS x, CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'id_periodo' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(uf) THEN uf END AS x, CASE WHEN NOT isnan(dolar) THEN dolar END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'dolar' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(uf) THEN uf END AS x, CASE WHEN NOT isnan(ipc) THEN ipc END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'ipc' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(uf) THEN uf END AS x, CASE WHEN NOT isnan(imacec) THEN imacec END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'imacec' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(uf) THEN uf END AS x, CASE WHEN NOT isnan(tpm) THEN tpm END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'tpm' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(uf) THEN uf END AS x, CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'uf' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(dolar) THEN dolar END AS x, CASE WHEN NOT isnan(ipc) THEN ipc END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'dolar' AS col_a, 'ipc' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(dolar) THEN dolar END AS x, CASE WHEN NOT isnan(imacec) THEN imacec END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'dolar' AS col_a, 'imacec' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(dolar) THEN dolar END AS x, CASE WHEN NOT isnan(tpm) THEN tpm END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'dolar' AS col_a, 'tpm' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(dolar) THEN dolar END AS x, CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'dolar' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(ipc) THEN ipc END AS x, CASE WHEN NOT isnan(imacec) THEN imacec END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'ipc' AS col_a, 'imacec' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(ipc) THEN ipc END AS x, CASE WHEN NOT isnan(tpm) THEN tpm END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'ipc' AS col_a, 'tpm' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(ipc) THEN ipc END AS x, CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'ipc' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(imacec) THEN imacec END AS x, CASE WHEN NOT isnan(tpm) THEN tpm END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'imacec' AS col_a, 'tpm' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(imacec) THEN imacec END AS x, CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'imacec' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
UNION ALL
(WITH d AS (SELECT x, y FROM (SELECT CASE WHEN NOT isnan(tpm) THEN tpm END AS x, CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END AS y FROM datos_macro) WHERE isfinite(x) AND isfinite(y)),
      r AS (SELECT RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
                   RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM d)
 SELECT 'datos_macro' AS table_name, 'tpm' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) AS n,
        CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(rx) > 0 AND STDDEV_SAMP(ry) > 0 THEN CORR(rx, ry) END AS rho
 FROM r)
