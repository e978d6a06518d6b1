-- Repeated keys and exact repeated rows of the dimension tables.
WITH k1 AS (SELECT COUNT(*) AS c FROM base_clientes GROUP BY id_cliente),
     r1 AS (SELECT COUNT(*) AS c FROM base_clientes
            GROUP BY id_cliente, id_barrio, id_comuna, segmento, canal, descr_flag_patente),
     k2 AS (SELECT COUNT(*) AS c FROM info_distritos GROUP BY id_barrio),
     r2 AS (SELECT COUNT(*) AS c FROM info_distritos
            GROUP BY id_barrio, indice_gse, n_habitantes, n_ptos_interes, superficie_km2, densidad_hab),
     k3 AS (SELECT COUNT(*) AS c FROM datos_macro GROUP BY id_periodo),
     r3 AS (SELECT COUNT(*) AS c FROM datos_macro
            GROUP BY id_periodo, uf, dolar, ipc, imacec, tpm, tasa_desempleo)
SELECT 'base_clientes' AS table_name, 'id_cliente' AS key_column, (SELECT SUM(c) FROM k1) AS n_rows,
       (SELECT SUM(c - 1) FROM k1) AS n_duplicates, (SELECT COUNT(*) FROM k1 WHERE c > 1) AS n_keys_repeated,
       (SELECT SUM(c - 1) FROM r1) AS n_exact_repeats
UNION ALL
SELECT 'info_distritos', 'id_barrio', (SELECT SUM(c) FROM k2), (SELECT SUM(c - 1) FROM k2),
       (SELECT COUNT(*) FROM k2 WHERE c > 1), (SELECT SUM(c - 1) FROM r2)
UNION ALL
SELECT 'datos_macro', 'id_periodo', (SELECT SUM(c) FROM k3), (SELECT SUM(c - 1) FROM k3),
       (SELECT COUNT(*) FROM k3 WHERE c > 1), (SELECT SUM(c - 1) FROM r3)
