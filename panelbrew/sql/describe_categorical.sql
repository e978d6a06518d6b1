-- Non-null count, distinct values, most frequent value and its count per text column.
SELECT 'venta_historica' AS table_name, 'tipo_mix' AS col, COUNT(tipo_mix) AS count, COUNT(DISTINCT tipo_mix) AS unique,
       (SELECT tipo_mix FROM venta_historica WHERE tipo_mix IS NOT NULL GROUP BY tipo_mix ORDER BY COUNT(*) DESC, tipo_mix LIMIT 1) AS top,
       (SELECT COUNT(*) FROM venta_historica WHERE tipo_mix IS NOT NULL GROUP BY tipo_mix ORDER BY COUNT(*) DESC, tipo_mix LIMIT 1) AS freq
FROM venta_historica
UNION ALL
SELECT 'base_clientes' AS table_name, 'segmento' AS col, COUNT(segmento) AS count, COUNT(DISTINCT segmento) AS unique,
       (SELECT segmento FROM base_clientes WHERE segmento IS NOT NULL GROUP BY segmento ORDER BY COUNT(*) DESC, segmento LIMIT 1) AS top,
       (SELECT COUNT(*) FROM base_clientes WHERE segmento IS NOT NULL GROUP BY segmento ORDER BY COUNT(*) DESC, segmento LIMIT 1) AS freq
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'canal' AS col, COUNT(canal) AS count, COUNT(DISTINCT canal) AS unique,
       (SELECT canal FROM base_clientes WHERE canal IS NOT NULL GROUP BY canal ORDER BY COUNT(*) DESC, canal LIMIT 1) AS top,
       (SELECT COUNT(*) FROM base_clientes WHERE canal IS NOT NULL GROUP BY canal ORDER BY COUNT(*) DESC, canal LIMIT 1) AS freq
FROM base_clientes
UNION ALL
SELECT 'base_clientes' AS table_name, 'descr_flag_patente' AS col, COUNT(descr_flag_patente) AS count, COUNT(DISTINCT descr_flag_patente) AS unique,
       (SELECT descr_flag_patente FROM base_clientes WHERE descr_flag_patente IS NOT NULL GROUP BY descr_flag_patente ORDER BY COUNT(*) DESC, descr_flag_patente LIMIT 1) AS top,
       (SELECT COUNT(*) FROM base_clientes WHERE descr_flag_patente IS NOT NULL GROUP BY descr_flag_patente ORDER BY COUNT(*) DESC, descr_flag_patente LIMIT 1) AS freq
FROM base_clientes
