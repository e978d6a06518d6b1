-- Lower-cased word counts per text column and the values containing each word.
SELECT 'venta_historica' AS table_name, 'tipo_mix' AS col, word, COUNT(*) AS n, COUNT(DISTINCT rid) AS n_values
FROM (SELECT rid, unnest(regexp_split_to_array(lower(v), '[^\p{L}\p{N}]+')) AS word
      FROM (SELECT ROW_NUMBER() OVER () AS rid, tipo_mix AS v FROM venta_historica WHERE tipo_mix IS NOT NULL))
WHERE word <> ''
GROUP BY word
UNION ALL
SELECT 'base_clientes' AS table_name, 'segmento' AS col, word, COUNT(*) AS n, COUNT(DISTINCT rid) AS n_values
FROM (SELECT rid, unnest(regexp_split_to_array(lower(v), '[^\p{L}\p{N}]+')) AS word
      FROM (SELECT ROW_NUMBER() OVER () AS rid, segmento AS v FROM base_clientes WHERE segmento IS NOT NULL))
WHERE word <> ''
GROUP BY word
UNION ALL
SELECT 'base_clientes' AS table_name, 'canal' AS col, word, COUNT(*) AS n, COUNT(DISTINCT rid) AS n_values
FROM (SELECT rid, unnest(regexp_split_to_array(lower(v), '[^\p{L}\p{N}]+')) AS word
      FROM (SELECT ROW_NUMBER() OVER () AS rid, canal AS v FROM base_clientes WHERE canal IS NOT NULL))
WHERE word <> ''
GROUP BY word
UNION ALL
SELECT 'base_clientes' AS table_name, 'descr_flag_patente' AS col, word, COUNT(*) AS n, COUNT(DISTINCT rid) AS n_values
FROM (SELECT rid, unnest(regexp_split_to_array(lower(v), '[^\p{L}\p{N}]+')) AS word
      FROM (SELECT ROW_NUMBER() OVER () AS rid, descr_flag_patente AS v FROM base_clientes WHERE descr_flag_patente IS NOT NULL))
WHERE word <> ''
GROUP BY word
