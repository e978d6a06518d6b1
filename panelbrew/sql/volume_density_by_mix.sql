-- Gaussian density of volumes strictly between 0 and 10 per mix on 200 points, min - 3h to max + 3h.
WITH v AS (
    SELECT tipo_mix, liq_um AS v FROM venta_historica
    WHERE liq_um > 0 AND liq_um < 10 AND NOT isnan(liq_um) AND tipo_mix IS NOT NULL
),
s AS (
    SELECT tipo_mix, COUNT(*) AS n, STDDEV_SAMP(v) AS sd, MIN(v) AS lo, MAX(v) AS hi
    FROM v GROUP BY tipo_mix HAVING COUNT(*) >= 2 AND STDDEV_SAMP(v) > 0
),
p AS (
    SELECT tipo_mix, n, sd * pow(CAST(n AS DOUBLE), -0.2) AS h, lo, hi, CAST(k AS INTEGER) AS point
    FROM s, range(1, 201) AS g(k)
),
px AS (
    SELECT *, (lo - 3 * h) + ((hi + 3 * h) - (lo - 3 * h)) * (point - 1) / 199 AS x FROM p
)
SELECT px.tipo_mix, point, x,
       SUM(exp(-(x - v.v) * (x - v.v) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM px JOIN v ON px.tipo_mix = v.tipo_mix
GROUP BY px.tipo_mix, point, x, n, h
