-- Negative volumes per mix as stored.
SELECT tipo_mix, CAST(SUM(CAST(liq_um AS DECIMAL(38, 10))) AS DOUBLE) AS sum_liq_um,
       MIN(liq_um) AS min_liq_um, MAX(liq_um) AS max_liq_um, COUNT(*) AS n_rows
FROM venta_historica
WHERE liq_um < 0 AND tipo_mix IS NOT NULL
GROUP BY tipo_mix
