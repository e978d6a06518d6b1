-- Per dataset and column: type, distinct values, null share, statistics, moments and IQR fences.
SELECT 'clientes' AS dataset, 'id_cliente' AS col, 'bigint' AS dtype, COUNT(DISTINCT id_cliente) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_cliente IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_cliente AS DOUBLE) AS v FROM base_clientes) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_cliente AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_cliente AS DOUBLE), 0.75) AS q3 FROM base_clientes)) AS f
UNION ALL
SELECT 'clientes' AS dataset, 'id_barrio' AS col, 'bigint' AS dtype, COUNT(DISTINCT id_barrio) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_barrio IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_barrio AS DOUBLE) AS v FROM base_clientes) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_barrio AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_barrio AS DOUBLE), 0.75) AS q3 FROM base_clientes)) AS f
UNION ALL
SELECT 'clientes' AS dataset, 'id_comuna' AS col, 'bigint' AS dtype, COUNT(DISTINCT id_comuna) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_comuna IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_comuna AS DOUBLE) AS v FROM base_clientes) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_comuna AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_comuna AS DOUBLE), 0.75) AS q3 FROM base_clientes)) AS f
UNION ALL
SELECT 'clientes' AS dataset, 'segmento' AS col, 'string' AS dtype, COUNT(DISTINCT segmento) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE segmento IS NULL) / COUNT(*), 2) AS null_pct, NULL AS count, NULL AS mean, NULL AS std, NULL AS min, NULL AS q1, NULL AS median, NULL AS q3, NULL AS max, NULL AS skew, NULL AS kurtosis, NULL AS lower, NULL AS upper, NULL AS outliers, NULL AS pct_outliers
FROM (SELECT * FROM base_clientes)
UNION ALL
SELECT 'clientes' AS dataset, 'canal' AS col, 'string' AS dtype, COUNT(DISTINCT canal) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE canal IS NULL) / COUNT(*), 2) AS null_pct, NULL AS count, NULL AS mean, NULL AS std, NULL AS min, NULL AS q1, NULL AS median, NULL AS q3, NULL AS max, NULL AS skew, NULL AS kurtosis, NULL AS lower, NULL AS upper, NULL AS outliers, NULL AS pct_outliers
FROM (SELECT * FROM base_clientes)
UNION ALL
SELECT 'clientes' AS dataset, 'descr_flag_patente' AS col, 'string' AS dtype, COUNT(DISTINCT descr_flag_patente) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE descr_flag_patente IS NULL) / COUNT(*), 2) AS null_pct, NULL AS count, NULL AS mean, NULL AS std, NULL AS min, NULL AS q1, NULL AS median, NULL AS q3, NULL AS max, NULL AS skew, NULL AS kurtosis, NULL AS lower, NULL AS upper, NULL AS outliers, NULL AS pct_outliers
FROM (SELECT * FROM base_clientes)
UNION ALL
SELECT 'barrios' AS dataset, 'id_barrio' AS col, 'bigint' AS dtype, COUNT(DISTINCT id_barrio) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_barrio IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_barrio AS DOUBLE) AS v FROM info_distritos) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_barrio AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_barrio AS DOUBLE), 0.75) AS q3 FROM info_distritos)) AS f
UNION ALL
SELECT 'barrios' AS dataset, 'indice_gse' AS col, 'double' AS dtype, COUNT(DISTINCT CASE WHEN indice_gse = 0 THEN 0.0 WHEN NOT isnan(indice_gse) THEN indice_gse END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (indice_gse IS NULL OR isnan(indice_gse))) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CASE WHEN NOT isnan(indice_gse) THEN indice_gse END AS v FROM info_distritos) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(indice_gse) THEN indice_gse END, 0.75) AS q3 FROM info_distritos)) AS f
UNION ALL
SELECT 'barrios' AS dataset, 'n_habitantes' AS col, 'bigint' AS dtype, COUNT(DISTINCT n_habitantes) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE n_habitantes IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(n_habitantes AS DOUBLE) AS v FROM info_distritos) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(n_habitantes AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(n_habitantes AS DOUBLE), 0.75) AS q3 FROM info_distritos)) AS f
UNION ALL
SELECT 'barrios' AS dataset, 'n_ptos_interes' AS col, 'bigint' AS dtype, COUNT(DISTINCT n_ptos_interes) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE n_ptos_interes IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(n_ptos_interes AS DOUBLE) AS v FROM info_distritos) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(n_ptos_interes AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(n_ptos_interes AS DOUBLE), 0.75) AS q3 FROM info_distritos)) AS f
UNION ALL
SELECT 'barrios' AS dataset, 'superficie_km2' AS col, 'double' AS dtype, COUNT(DISTINCT CASE WHEN superficie_km2 = 0 THEN 0.0 WHEN NOT isnan(superficie_km2) THEN superficie_km2 END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (superficie_km2 IS NULL OR isnan(superficie_km2))) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END AS v FROM info_distritos) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(superficie_km2) THEN superficie_km2 END, 0.75) AS q3 FROM info_distritos)) AS f
UNION ALL
SELECT 'barrios' AS dataset, 'densidad_hab' AS col, 'double' AS dtype, COUNT(DISTINCT CASE WHEN densidad_hab = 0 THEN 0.0 WHEN NOT isnan(densidad_hab) THEN densidad_hab END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (densidad_hab IS NULL OR isnan(densidad_hab))) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END AS v FROM info_distritos) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(densidad_hab) THEN densidad_hab END, 0.75) AS q3 FROM info_distritos)) AS f
UNION ALL
SELECT 'macro_vars' AS dataset, 'id_periodo' AS col, 'int' AS dtype, COUNT(DISTINCT id_periodo) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_periodo IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_periodo AS DOUBLE) AS v FROM datos_macro) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_periodo AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_periodo AS DOUBLE), 0.75) AS q3 FROM datos_macro)) AS f
UNION ALL
SELECT 'macro_vars' AS dataset, 'uf' AS col, 'double' AS dtype, COUNT(DISTINCT CASE WHEN uf = 0 THEN 0.0 WHEN NOT isnan(uf) THEN uf END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (uf IS NULL OR isnan(uf))) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CASE WHEN NOT isnan(uf) THEN uf END AS v FROM datos_macro) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CASE WHEN NOT isnan(uf) THEN uf END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(uf) THEN uf END, 0.75) AS q3 FROM datos_macro)) AS f
UNION ALL
SELECT 'macro_vars' AS dataset, 'dolar' AS col, 'double' AS dtype, COUNT(DISTINCT CASE WHEN dolar = 0 THEN 0.0 WHEN NOT isnan(dolar) THEN dolar END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (dolar IS NULL OR isnan(dolar))) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CASE WHEN NOT isnan(dolar) THEN dolar END AS v FROM datos_macro) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CASE WHEN NOT isnan(dolar) THEN dolar END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(dolar) THEN dolar END, 0.75) AS q3 FROM datos_macro)) AS f
UNION ALL
SELECT 'macro_vars' AS dataset, 'ipc' AS col, 'double' AS dtype, COUNT(DISTINCT CASE WHEN ipc = 0 THEN 0.0 WHEN NOT isnan(ipc) THEN ipc END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (ipc IS NULL OR isnan(ipc))) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CASE WHEN NOT isnan(ipc) THEN ipc END AS v FROM datos_macro) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CASE WHEN NOT isnan(ipc) THEN ipc END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(ipc) THEN ipc END, 0.75) AS q3 FROM datos_macro)) AS f
UNION ALL
SELECT 'macro_vars' AS dataset, 'imacec' AS col, 'double' AS dtype, COUNT(DISTINCT CASE WHEN imacec = 0 THEN 0.0 WHEN NOT isnan(imacec) THEN imacec END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (imacec IS NULL OR isnan(imacec))) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CASE WHEN NOT isnan(imacec) THEN imacec END AS v FROM datos_macro) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CASE WHEN NOT isnan(imacec) THEN imacec END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(imacec) THEN imacec END, 0.75) AS q3 FROM datos_macro)) AS f
UNION ALL
SELECT 'macro_vars' AS dataset, 'tpm' AS col, 'double' AS dtype, COUNT(DISTINCT CASE WHEN tpm = 0 THEN 0.0 WHEN NOT isnan(tpm) THEN tpm END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (tpm IS NULL OR isnan(tpm))) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CASE WHEN NOT isnan(tpm) THEN tpm END AS v FROM datos_macro) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CASE WHEN NOT isnan(tpm) THEN tpm END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(tpm) THEN tpm END, 0.75) AS q3 FROM datos_macro)) AS f
UNION ALL
SELECT 'macro_vars' AS dataset, 'tasa_desempleo' AS col, 'double' AS dtype, COUNT(DISTINCT CASE WHEN tasa_desempleo = 0 THEN 0.0 WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (tasa_desempleo IS NULL OR isnan(tasa_desempleo))) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END AS v FROM datos_macro) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(tasa_desempleo) THEN tasa_desempleo END, 0.75) AS q3 FROM datos_macro)) AS f
UNION ALL
SELECT 'ventas_cervezas' AS dataset, 'id_categoria' AS col, 'int' AS dtype, COUNT(DISTINCT id_categoria) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_categoria IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_categoria AS DOUBLE) AS v FROM venta_historica WHERE id_categoria = 1) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_categoria AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_categoria AS DOUBLE), 0.75) AS q3 FROM venta_historica WHERE id_categoria = 1)) AS f
UNION ALL
SELECT 'ventas_cervezas' AS dataset, 'id_cliente' AS col, 'bigint' AS dtype, COUNT(DISTINCT id_cliente) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_cliente IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_cliente AS DOUBLE) AS v FROM venta_historica WHERE id_categoria = 1) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_cliente AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_cliente AS DOUBLE), 0.75) AS q3 FROM venta_historica WHERE id_categoria = 1)) AS f
UNION ALL
SELECT 'ventas_cervezas' AS dataset, 'id_periodo' AS col, 'int' AS dtype, COUNT(DISTINCT id_periodo) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_periodo IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_periodo AS DOUBLE) AS v FROM venta_historica WHERE id_categoria = 1) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_periodo AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_periodo AS DOUBLE), 0.75) AS q3 FROM venta_historica WHERE id_categoria = 1)) AS f
UNION ALL
SELECT 'ventas_cervezas' AS dataset, 'tipo_mix' AS col, 'string' AS dtype, COUNT(DISTINCT tipo_mix) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE tipo_mix IS NULL) / COUNT(*), 2) AS null_pct, NULL AS count, NULL AS mean, NULL AS std, NULL AS min, NULL AS q1, NULL AS median, NULL AS q3, NULL AS max, NULL AS skew, NULL AS kurtosis, NULL AS lower, NULL AS upper, NULL AS outliers, NULL AS pct_outliers
FROM (SELECT * FROM venta_historica WHERE id_categoria = 1)
UNION ALL
SELECT 'ventas_cervezas' AS dataset, 'id_sku_venta' AS col, 'bigint' AS dtype, COUNT(DISTINCT id_sku_venta) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_sku_venta IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_sku_venta AS DOUBLE) AS v FROM venta_historica WHERE id_categoria = 1) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_sku_venta AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_sku_venta AS DOUBLE), 0.75) AS q3 FROM venta_historica WHERE id_categoria = 1)) AS f
UNION ALL
SELECT 'ventas_cervezas' AS dataset, 'liq_um' AS col, 'double' AS dtype, COUNT(DISTINCT CASE WHEN liq_um = 0 THEN 0.0 WHEN NOT isnan(liq_um) THEN liq_um END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (liq_um IS NULL OR isnan(liq_um))) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CASE WHEN NOT isnan(liq_um) THEN liq_um END AS v FROM venta_historica WHERE id_categoria = 1) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CASE WHEN NOT isnan(liq_um) THEN liq_um END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(liq_um) THEN liq_um END, 0.75) AS q3 FROM venta_historica WHERE id_categoria = 1)) AS f
UNION ALL
SELECT 'ventas_analcoholicos' AS dataset, 'id_categoria' AS col, 'int' AS dtype, COUNT(DISTINCT id_categoria) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_categoria IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_categoria AS DOUBLE) AS v FROM venta_historica WHERE id_categoria = 3) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_categoria AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_categoria AS DOUBLE), 0.75) AS q3 FROM venta_historica WHERE id_categoria = 3)) AS f
UNION ALL
SELECT 'ventas_analcoholicos' AS dataset, 'id_cliente' AS col, 'bigint' AS dtype, COUNT(DISTINCT id_cliente) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_cliente IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_cliente AS DOUBLE) AS v FROM venta_historica WHERE id_categoria = 3) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_cliente AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_cliente AS DOUBLE), 0.75) AS q3 FROM venta_historica WHERE id_categoria = 3)) AS f
UNION ALL
SELECT 'ventas_analcoholicos' AS dataset, 'id_periodo' AS col, 'int' AS dtype, COUNT(DISTINCT id_periodo) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_periodo IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_periodo AS DOUBLE) AS v FROM venta_historica WHERE id_categoria = 3) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_periodo AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_periodo AS DOUBLE), 0.75) AS q3 FROM venta_historica WHERE id_categoria = 3)) AS f
UNION ALL
SELECT 'ventas_analcoholicos' AS dataset, 'tipo_mix' AS col, 'string' AS dtype, COUNT(DISTINCT tipo_mix) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE tipo_mix IS NULL) / COUNT(*), 2) AS null_pct, NULL AS count, NULL AS mean, NULL AS std, NULL AS min, NULL AS q1, NULL AS median, NULL AS q3, NULL AS max, NULL AS skew, NULL AS kurtosis, NULL AS lower, NULL AS upper, NULL AS outliers, NULL AS pct_outliers
FROM (SELECT * FROM venta_historica WHERE id_categoria = 3)
UNION ALL
SELECT 'ventas_analcoholicos' AS dataset, 'id_sku_venta' AS col, 'bigint' AS dtype, COUNT(DISTINCT id_sku_venta) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE id_sku_venta IS NULL) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CAST(id_sku_venta AS DOUBLE) AS v FROM venta_historica WHERE id_categoria = 3) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CAST(id_sku_venta AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(id_sku_venta AS DOUBLE), 0.75) AS q3 FROM venta_historica WHERE id_categoria = 3)) AS f
UNION ALL
SELECT 'ventas_analcoholicos' AS dataset, 'liq_um' AS col, 'double' AS dtype, COUNT(DISTINCT CASE WHEN liq_um = 0 THEN 0.0 WHEN NOT isnan(liq_um) THEN liq_um END) AS nunique,
       round_even(100.0 * COUNT(*) FILTER (WHERE (liq_um IS NULL OR isnan(liq_um))) / COUNT(*), 2) AS null_pct,
       CASE WHEN COUNT(v) > 0 THEN COUNT(v) END AS count, CASE WHEN isfinite(AVG(v)) THEN AVG(v) END AS mean, CASE WHEN isfinite(STDDEV_SAMP(v)) THEN STDDEV_SAMP(v) END AS std,
       CASE WHEN isfinite(MIN(v)) THEN MIN(v) END AS min, CASE WHEN isfinite(quantile_cont(v, 0.25)) THEN quantile_cont(v, 0.25) END AS q1, CASE WHEN isfinite(quantile_cont(v, 0.5)) THEN quantile_cont(v, 0.5) END AS median,
       CASE WHEN isfinite(quantile_cont(v, 0.75)) THEN quantile_cont(v, 0.75) END AS q3, CASE WHEN isfinite(MAX(v)) THEN MAX(v) END AS max,
       CASE WHEN COUNT(v) >= 3 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(skewness(v)) THEN skewness(v) END END END AS skew,
       CASE WHEN COUNT(v) >= 4 THEN CASE WHEN MIN(v) = MAX(v) THEN 0.0 ELSE CASE WHEN isfinite(kurtosis(v)) THEN kurtosis(v) END END END AS kurtosis,
       CASE WHEN isfinite(ANY_VALUE(lo)) THEN ANY_VALUE(lo) END AS lower, CASE WHEN isfinite(ANY_VALUE(hi)) THEN ANY_VALUE(hi) END AS upper,
       CASE WHEN COUNT(v) > 0 THEN COUNT(*) FILTER (WHERE v < lo OR v > hi) END AS outliers,
       CASE WHEN COUNT(v) > 0 THEN round_even(100.0 * COUNT(*) FILTER (WHERE v < lo OR v > hi) / COUNT(v), 2) END AS pct_outliers
FROM (SELECT *, CASE WHEN NOT isnan(liq_um) THEN liq_um END AS v FROM venta_historica WHERE id_categoria = 3) AS d,
     (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(CASE WHEN NOT isnan(liq_um) THEN liq_um END, 0.25) AS q1, quantile_cont(CASE WHEN NOT isnan(liq_um) THEN liq_um END, 0.75) AS q3 FROM venta_historica WHERE id_categoria = 3)) AS f
