-- Remaining purchase rows to the end of the series, carried at most twelve rows, else 12.
WITH panel AS (
    SELECT id_cliente, id_periodo,
           CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen
    FROM venta_historica
    WHERE id_categoria = 1 AND id_cliente IS NOT NULL
    GROUP BY id_cliente, id_periodo
),
flag AS (SELECT *, CASE WHEN volumen > 0 THEN 1 ELSE 0 END AS compra FROM panel),
rem AS (
    SELECT *,
           CASE WHEN compra = 1 THEN
               SUM(compra) OVER (PARTITION BY id_cliente ORDER BY id_periodo ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
           END AS c
    FROM flag
)
SELECT id_cliente, id_periodo, volumen, compra,
       CAST(COALESCE(LAST_VALUE(c IGNORE NULLS) OVER (PARTITION BY id_cliente ORDER BY id_periodo
                                                      ROWS BETWEEN 12 PRECEDING AND CURRENT ROW), 12) AS INTEGER) AS R
FROM rem
