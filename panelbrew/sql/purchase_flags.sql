-- Purchase flag: positive net volume.
WITH panel AS (
    SELECT id_cliente, id_periodo,
           CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS volumen
    FROM venta_historica
    WHERE id_categoria = 1 AND id_cliente IS NOT NULL
    GROUP BY id_cliente, id_periodo
)
SELECT id_cliente, id_periodo, volumen, CASE WHEN volumen > 0 THEN 1 ELSE 0 END AS compra
FROM panel
