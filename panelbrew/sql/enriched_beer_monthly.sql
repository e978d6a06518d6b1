-- Beer volume per customer and month left-joined to customer, district and macro rows.
WITH p AS (
    SELECT id_cliente, id_periodo,
           CAST(COALESCE(SUM(CASE WHEN NOT isnan(liq_um) THEN CAST(liq_um AS DECIMAL(38, 10)) END), 0) AS DOUBLE) AS liq_um
    FROM venta_historica
    WHERE id_categoria = 1 AND id_cliente IS NOT NULL
    GROUP BY id_cliente, id_periodo
)
SELECT p.id_cliente, p.id_periodo, p.liq_um,
       c.id_barrio, c.id_comuna, c.segmento, c.canal, c.descr_flag_patente,
       d.indice_gse, d.n_habitantes, d.n_ptos_interes, d.superficie_km2, d.densidad_hab,
       m.uf, m.dolar, m.ipc, m.imacec, m.tpm, m.tasa_desempleo
FROM p
LEFT JOIN base_clientes c ON p.id_cliente = c.id_cliente
LEFT JOIN info_distritos d ON c.id_barrio = d.id_barrio
LEFT JOIN datos_macro m ON p.id_periodo = m.id_periodo
