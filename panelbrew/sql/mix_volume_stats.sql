-- Positive-volume statistics per mix (null mix is a group).
SELECT tipo_mix, MIN(liq_um) AS min_liq_um, MAX(liq_um) AS max_liq_um,
       round(AVG(liq_um), 2) AS avg_liq_um, round(STDDEV_SAMP(liq_um), 2) AS stddev_liq_um,
       mode(liq_um ORDER BY liq_um) AS mode_liq_um, quantile_cont(liq_um, 0.5) AS median_liq_um
FROM venta_historica
WHERE liq_um > 0 AND NOT isnan(liq_um)
GROUP BY tipo_mix
