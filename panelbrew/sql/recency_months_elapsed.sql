-- Calendar months since the latest purchase row, capped at twelve.
WITH panel AS (
    SELECT id_cliente, id_periodo,
           CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen
    FROM venta_historica
    WHERE id_categoria = 1 AND id_cliente IS NOT NULL
    GROUP BY id_cliente, id_periodo
),
flag AS (
    SELECT *, CASE WHEN volumen > 0 THEN 1 ELSE 0 END AS compra,
           (id_periodo // 100) * 12 + id_periodo % 100 AS idx
    FROM panel
),
lastbuy AS (
    SELECT *, LAST_VALUE(CASE WHEN compra = 1 THEN idx END IGNORE NULLS)
                  OVER (PARTITION BY id_cliente ORDER BY id_periodo ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lb
    FROM flag
)
SELECT id_cliente, id_periodo, volumen, compra,
       CAST(COALESCE(LEAST(idx - lb, 12), 12) AS INTEGER) AS R_elapsed
FROM lastbuy
