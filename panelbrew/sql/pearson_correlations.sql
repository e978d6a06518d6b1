-- Pearson correlation of every numeric pair over rows where both are finite.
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
