-- Columns per type family, from the stored column types of each table.
SELECT table_name, CAST(COUNT(*) AS INTEGER) AS n_columns,
       CAST(COUNT(*) FILTER (WHERE data_type = 'VARCHAR') AS INTEGER) AS n_text,
       CAST(COUNT(*) FILTER (WHERE data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
                            OR data_type LIKE 'DECIMAL%') AS INTEGER) AS n_numeric,
       CAST(COUNT(*) FILTER (WHERE data_type = 'DATE' OR data_type LIKE 'TIMESTAMP%') AS INTEGER) AS n_datetime,
       CAST(COUNT(*) FILTER (WHERE data_type = 'BOOLEAN') AS INTEGER) AS n_boolean
FROM information_schema.columns
WHERE table_name IN ('venta_historica', 'base_clientes', 'info_distritos', 'datos_macro')
GROUP BY table_name
