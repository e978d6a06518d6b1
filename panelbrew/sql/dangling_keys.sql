-- Referencing keys missing from the referenced table.
SELECT 'venta_historica.id_cliente->base_clientes.id_cliente' AS relation,
       COUNT(v.id_cliente) AS n_rows,
       COUNT(*) FILTER (WHERE v.id_cliente IS NOT NULL AND v.id_cliente NOT IN (SELECT id_cliente FROM base_clientes)) AS n_missing_rows,
       COUNT(DISTINCT v.id_cliente) FILTER (WHERE v.id_cliente NOT IN (SELECT id_cliente FROM base_clientes)) AS n_missing_keys,
       COUNT(*) FILTER (WHERE v.id_cliente IS NULL) AS n_null_rows
FROM venta_historica v
UNION ALL
SELECT 'base_clientes.id_barrio->info_distritos.id_barrio', COUNT(c.id_barrio),
       COUNT(*) FILTER (WHERE c.id_barrio IS NOT NULL AND c.id_barrio NOT IN (SELECT id_barrio FROM info_distritos)),
       COUNT(DISTINCT c.id_barrio) FILTER (WHERE c.id_barrio NOT IN (SELECT id_barrio FROM info_distritos)),
       COUNT(*) FILTER (WHERE c.id_barrio IS NULL)
FROM base_clientes c
UNION ALL
SELECT 'venta_historica.id_periodo->datos_macro.id_periodo', COUNT(v.id_periodo),
       COUNT(*) FILTER (WHERE v.id_periodo IS NOT NULL AND v.id_periodo NOT IN (SELECT id_periodo FROM datos_macro)),
       COUNT(DISTINCT v.id_periodo) FILTER (WHERE v.id_periodo NOT IN (SELECT id_periodo FROM datos_macro)),
       COUNT(*) FILTER (WHERE v.id_periodo IS NULL)
FROM venta_historica v
