-- Quartiles, whiskers and outliers of volume per mix.
WITH v AS (
    SELECT tipo_mix, liq_um AS x FROM venta_historica
    WHERE tipo_mix IS NOT NULL AND liq_um IS NOT NULL AND NOT isnan(liq_um)
),
q AS (
    SELECT tipo_mix, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY tipo_mix
)
SELECT q.tipo_mix, n, q1, median, q3,
       MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       COUNT(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v JOIN q USING (tipo_mix)
GROUP BY q.tipo_mix, n, q1, median, q3
