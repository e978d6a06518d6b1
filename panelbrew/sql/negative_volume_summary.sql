-- Count, share and exact total of negative volumes.
SELECT COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE liq_um < 0) AS n_negative,
       100.0 * COUNT(*) FILTER (WHERE liq_um < 0) / COUNT(*) AS pct_negative,
       CAST(COALESCE(SUM(CASE WHEN liq_um < 0 AND NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS sum_negative
FROM venta_historica
