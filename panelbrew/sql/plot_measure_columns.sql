-- Numeric columns whose lower-cased name contains none of id, codigo, sku, liq_um (first 50 per table).
SELECT table_name, column_name AS col, CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns
WHERE table_name IN ('venta_historica', 'base_clientes', 'info_distritos', 'datos_macro')
  AND (data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') OR data_type LIKE 'DECIMAL%')
  AND lower(column_name) NOT LIKE '%id%' AND lower(column_name) NOT LIKE '%codigo%'
  AND lower(column_name) NOT LIKE '%sku%' AND lower(column_name) NOT LIKE '%liq_um%'
QUALIFY ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY ordinal_position) <= 50
