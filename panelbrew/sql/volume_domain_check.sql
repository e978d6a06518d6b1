-- Negative count and extremes of liq_um for categories 1 and 3.
SELECT id_categoria, COUNT(*) FILTER (WHERE liq_um < 0) AS n_negative,
       MIN(CASE WHEN NOT isnan(liq_um) THEN liq_um END) AS min_liq_um,
       MAX(CASE WHEN NOT isnan(liq_um) THEN liq_um END) AS max_liq_um
FROM venta_historica
WHERE id_categoria IN (1, 3)
GROUP BY id_categoria
