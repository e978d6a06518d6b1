-- Every row with a negative volume.
SELECT * FROM venta_historica WHERE liq_um < 0 AND NOT isnan(liq_um)
