-- Ten most frequent values of every text and integer column.
SELECT * FROM (
(SELECT 'venta_historica' AS table_name, 'tipo_mix' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(tipo_mix AS VARCHAR) AS value, COUNT(*) AS n FROM venta_historica WHERE tipo_mix IS NOT NULL GROUP BY tipo_mix)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'id_categoria' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(value AS BIGINT)) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(id_categoria AS VARCHAR) AS value, COUNT(*) AS n FROM venta_historica WHERE id_categoria IS NOT NULL GROUP BY id_categoria)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'id_cliente' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(value AS BIGINT)) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(id_cliente AS VARCHAR) AS value, COUNT(*) AS n FROM venta_historica WHERE id_cliente IS NOT NULL GROUP BY id_cliente)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'id_periodo' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(value AS BIGINT)) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(id_periodo AS VARCHAR) AS value, COUNT(*) AS n FROM venta_historica WHERE id_periodo IS NOT NULL GROUP BY id_periodo)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'venta_historica' AS table_name, 'id_sku_venta' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(value AS BIGINT)) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(id_sku_venta AS VARCHAR) AS value, COUNT(*) AS n FROM venta_historica WHERE id_sku_venta IS NOT NULL GROUP BY id_sku_venta)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'base_clientes' AS table_name, 'segmento' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(segmento AS VARCHAR) AS value, COUNT(*) AS n FROM base_clientes WHERE segmento IS NOT NULL GROUP BY segmento)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'base_clientes' AS table_name, 'canal' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(canal AS VARCHAR) AS value, COUNT(*) AS n FROM base_clientes WHERE canal IS NOT NULL GROUP BY canal)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'base_clientes' AS table_name, 'descr_flag_patente' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(descr_flag_patente AS VARCHAR) AS value, COUNT(*) AS n FROM base_clientes WHERE descr_flag_patente IS NOT NULL GROUP BY descr_flag_patente)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'base_clientes' AS table_name, 'id_cliente' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(value AS BIGINT)) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(id_cliente AS VARCHAR) AS value, COUNT(*) AS n FROM base_clientes WHERE id_cliente IS NOT NULL GROUP BY id_cliente)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'base_clientes' AS table_name, 'id_barrio' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(value AS BIGINT)) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(id_barrio AS VARCHAR) AS value, COUNT(*) AS n FROM base_clientes WHERE id_barrio IS NOT NULL GROUP BY id_barrio)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'base_clientes' AS table_name, 'id_comuna' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(value AS BIGINT)) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(id_comuna AS VARCHAR) AS value, COUNT(*) AS n FROM base_clientes WHERE id_comuna IS NOT NULL GROUP BY id_comuna)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'id_barrio' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(value AS BIGINT)) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(id_barrio AS VARCHAR) AS value, COUNT(*) AS n FROM info_distritos WHERE id_barrio IS NOT NULL GROUP BY id_barrio)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'n_habitantes' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(value AS BIGINT)) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(n_habitantes AS VARCHAR) AS value, COUNT(*) AS n FROM info_distritos WHERE n_habitantes IS NOT NULL GROUP BY n_habitantes)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'info_distritos' AS table_name, 'n_ptos_interes' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(value AS BIGINT)) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(n_ptos_interes AS VARCHAR) AS value, COUNT(*) AS n FROM info_distritos WHERE n_ptos_interes IS NOT NULL GROUP BY n_ptos_interes)
QUALIFY rank <= 10)
UNION ALL
(SELECT 'datos_macro' AS table_name, 'id_periodo' AS col, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(value AS BIGINT)) AS INTEGER) AS rank,
       value, n AS count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM (SELECT CAST(id_periodo AS VARCHAR) AS value, COUNT(*) AS n FROM datos_macro WHERE id_periodo IS NOT NULL GROUP BY id_periodo)
QUALIFY rank <= 10))
