-- Rows beyond the first per (customer, month, SKU), null keys equal.
WITH g AS (
    SELECT id_categoria, COUNT(*) AS c
    FROM venta_historica
    WHERE id_categoria IN (1, 3)
    GROUP BY id_categoria, id_cliente, id_periodo, id_sku_venta
)
SELECT id_categoria, SUM(c) AS n_rows, SUM(c - 1) AS n_duplicates, COUNT(*) FILTER (WHERE c > 1) AS n_keys_repeated
FROM g GROUP BY id_categoria
