-- Panel rows, first and last valid month, calendar gaps and rows with complete features.
WITH panel AS (
    SELECT id_cliente, id_periodo,
           CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen
    FROM venta_historica
    WHERE id_categoria = 1 AND id_cliente IS NOT NULL
    GROUP BY id_cliente, id_periodo
),
v AS (
    SELECT *, id_periodo BETWEEN 100001 AND 999912 AND id_periodo % 100 BETWEEN 1 AND 12 AS ok
    FROM panel
),
agg AS (
    SELECT id_cliente, COUNT(*) AS n_months,
           MIN(CASE WHEN ok THEN id_periodo END) AS first_periodo,
           MAX(CASE WHEN ok THEN id_periodo END) AS last_periodo,
           COUNT(CASE WHEN ok THEN 1 END) AS n_valid
    FROM v GROUP BY id_cliente
)
SELECT id_cliente, n_months, first_periodo, last_periodo,
       CAST(COALESCE(GREATEST(((last_periodo // 100) * 12 + last_periodo % 100)
                              - ((first_periodo // 100) * 12 + first_periodo % 100) + 1 - n_valid, 0), 0) AS BIGINT) AS n_gaps,
       CAST(GREATEST(n_months - 30, 0) AS BIGINT) AS n_complete
FROM agg
