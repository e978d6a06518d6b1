-- Length statistics in code points per text column.
SELECT 'venta_historica' AS table_name, 'tipo_mix' AS col, COUNT(tipo_mix) AS n, CAST(MIN(length(tipo_mix)) AS INTEGER) AS min_len,
       CAST(MAX(length(tipo_mix)) AS INTEGER) AS max_len, AVG(length(tipo_mix)) AS mean_len,
       quantile_cont(length(tipo_mix), 0.5) AS median_len
FROM venta_historica
UNION ALL
SELECT 'base_clientes' AS table_name, 'segmento' AS col, COUNT(segmento) AS n, CAST(MIN(length(segmento)) AS INTEGER) AS min_len,
       CAST(MAX(length(segmento)) AS INTEGER) AS max_len, AVG(length(segmento)) AS mean_len,
       quantile_cont(length(segmento), 0.5) AS median_len
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'canal' AS col, COUNT(canal) AS n, CAST(MIN(length(canal)) AS INTEGER) AS min_len,
       CAST(MAX(length(canal)) AS INTEGER) AS max_len, AVG(length(canal)) AS mean_len,
       quantile_cont(length(canal), 0.5) AS median_len
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'descr_flag_patente' AS col, COUNT(descr_flag_patente) AS n, CAST(MIN(length(descr_flag_patente)) AS INTEGER) AS min_len,
       CAST(MAX(length(descr_flag_patente)) AS INTEGER) AS max_len, AVG(length(descr_flag_patente)) AS mean_len,
       quantile_cont(length(descr_flag_patente), 0.5) AS median_len
FROM base_clientes
