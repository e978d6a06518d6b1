-- Quartile fences and values strictly outside them per numeric column with values.
SELECT 'venta_historica' AS table_name, 'id_categoria' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CAST(id_categoria AS DOUBLE) AS v FROM venta_historica) AS d,
     (SELECT quantile_cont(CAST(id_categoria AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_categoria AS DOUBLE), 0.75) AS q3 FROM venta_historica) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_cliente' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CAST(id_cliente AS DOUBLE) AS v FROM venta_historica) AS d,
     (SELECT quantile_cont(CAST(id_cliente AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_cliente AS DOUBLE), 0.75) AS q3 FROM venta_historica) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_periodo' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CAST(id_periodo AS DOUBLE) AS v FROM venta_historica) AS d,
     (SELECT quantile_cont(CAST(id_periodo AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_periodo AS DOUBLE), 0.75) AS q3 FROM venta_historica) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CAST(id_sku_venta AS DOUBLE) AS v FROM venta_historica) AS d,
     (SELECT quantile_cont(CAST(id_sku_venta AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_sku_venta AS DOUBLE), 0.75) AS q3 FROM venta_historica) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'venta_historica' AS table_name, 'liq_um' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(liq_um) THEN liq_um END AS v FROM venta_historica) AS d,
     (SELECT quantile_cont(CASE WHEN NOT isnan(liq_um) THEN liq_um END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(liq_um) THEN liq_um END, 0.75) AS q3 FROM venta_historica) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_cliente' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CAST(id_cliente AS DOUBLE) AS v FROM base_clientes) AS d,
     (SELECT quantile_cont(CAST(id_cliente AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_cliente AS DOUBLE), 0.75) AS q3 FROM base_clientes) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_barrio' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CAST(id_barrio AS DOUBLE) AS v FROM base_clientes) AS d,
     (SELECT quantile_cont(CAST(id_barrio AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_barrio AS DOUBLE), 0.75) AS q3 FROM base_clientes) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'base_clientes' AS table_name, 'id_comuna' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CAST(id_comuna AS DOUBLE) AS v FROM base_clientes) AS d,
     (SELECT quantile_cont(CAST(id_comuna AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_comuna AS DOUBLE), 0.75) AS q3 FROM base_clientes) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'info_distritos' AS table_name, 'id_barrio' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CAST(id_barrio AS DOUBLE) AS v FROM info_distritos) AS d,
     (SELECT quantile_cont(CAST(id_barrio AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_barrio AS DOUBLE), 0.75) AS q3 FROM info_distritos) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'info_distritos' AS table_name, 'indice_gse' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(indice_gse) THEN indice_gse END AS v FROM info_distritos) AS d,
     (SELECT quantile_cont(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END, 0.75) AS q3 FROM info_distritos) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CAST(n_habitantes AS DOUBLE) AS v FROM info_distritos) AS d,
     (SELECT quantile_cont(CAST(n_habitantes AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(n_habitantes AS DOUBLE), 0.75) AS q3 FROM info_distritos) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CAST(n_ptos_interes AS DOUBLE) AS v FROM info_distritos) AS d,
     (SELECT quantile_cont(CAST(n_ptos_interes AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(n_ptos_interes AS DOUBLE), 0.75) AS q3 FROM info_distritos) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'info_distritos' AS table_name, 'superficie_km2' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END AS v FROM info_distritos) AS d,
     (SELECT quantile_cont(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END, 0.75) AS q3 FROM info_distritos) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'info_distritos' AS table_name, 'densidad_hab' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END AS v FROM info_distritos) AS d,
     (SELECT quantile_cont(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END, 0.75) AS q3 FROM info_distritos) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'datos_macro' AS table_name, 'id_periodo' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CAST(id_periodo AS DOUBLE) AS v FROM datos_macro) AS d,
     (SELECT quantile_cont(CAST(id_periodo AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_periodo AS DOUBLE), 0.75) AS q3 FROM datos_macro) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'datos_macro' AS table_name, 'uf' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(uf) THEN uf END AS v FROM datos_macro) AS d,
     (SELECT quantile_cont(CASE WHEN NOT isnan(uf) THEN uf END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(uf) THEN uf END, 0.75) AS q3 FROM datos_macro) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'datos_macro' AS table_name, 'dolar' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(dolar) THEN dolar END AS v FROM datos_macro) AS d,
     (SELECT quantile_cont(CASE WHEN NOT isnan(dolar) THEN dolar END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(dolar) THEN dolar END, 0.75) AS q3 FROM datos_macro) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'datos_macro' AS table_name, 'ipc' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(ipc) THEN ipc END AS v FROM datos_macro) AS d,
     (SELECT quantile_cont(CASE WHEN NOT isnan(ipc) THEN ipc END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(ipc) THEN ipc END, 0.75) AS q3 FROM datos_macro) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'datos_macro' AS table_name, 'imacec' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(imacec) THEN imacec END AS v FROM datos_macro) AS d,
     (SELECT quantile_cont(CASE WHEN NOT isnan(imacec) THEN imacec END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(imacec) THEN imacec END, 0.75) AS q3 FROM datos_macro) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'datos_macro' AS table_name, 'tpm' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(tpm) THEN tpm END AS v FROM datos_macro) AS d,
     (SELECT quantile_cont(CASE WHEN NOT isnan(tpm) THEN tpm END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(tpm) THEN tpm END, 0.75) AS q3 FROM datos_macro) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
UNION ALL
SELECT 'datos_macro' AS table_name, 'tasa_desempleo' AS col, COUNT(*) AS count,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       round_even(100.0 * COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / COUNT(*), 2) AS pct_outliers,
       CASE WHEN isfinite(ANY_VALUE(q1)) THEN ANY_VALUE(q1) END AS q1, CASE WHEN isfinite(ANY_VALUE(q3)) THEN ANY_VALUE(q3) END AS q3, CASE WHEN isfinite(ANY_VALUE(q3 - q1)) THEN ANY_VALUE(q3 - q1) END AS iqr,
       CASE WHEN isfinite(ANY_VALUE(q1 - 1.5 * (q3 - q1))) THEN ANY_VALUE(q1 - 1.5 * (q3 - q1)) END AS lower, CASE WHEN isfinite(ANY_VALUE(q3 + 1.5 * (q3 - q1))) THEN ANY_VALUE(q3 + 1.5 * (q3 - q1)) END AS upper,
       MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END AS v FROM datos_macro) AS d,
     (SELECT quantile_cont(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END, 0.75) AS q3 FROM datos_macro) AS q
WHERE v IS NOT NULL
HAVING COUNT(*) > 0
