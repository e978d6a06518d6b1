-- Pearson r between monthly beer volume and the enriched customer, district and macro measures.
WITH e AS (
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
)
SELECT 'id_cliente' AS col_a, 'id_periodo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_periodo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'liq_um' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(liq_um AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(liq_um AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(liq_um AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(liq_um AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(liq_um AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(liq_um AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'id_barrio' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'id_comuna' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'indice_gse' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'n_habitantes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'superficie_km2' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'uf' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_cliente' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(id_cliente AS DOUBLE) END, CASE WHEN isfinite(CAST(id_cliente AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'liq_um' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(liq_um AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(liq_um AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(liq_um AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(liq_um AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(liq_um AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(liq_um AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'id_barrio' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'id_comuna' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'indice_gse' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'n_habitantes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'superficie_km2' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'uf' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_periodo' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(id_periodo AS DOUBLE) END, CASE WHEN isfinite(CAST(id_periodo AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'id_barrio' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(id_barrio AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'id_comuna' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'indice_gse' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'n_habitantes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'superficie_km2' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'uf' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'liq_um' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(liq_um AS DOUBLE) END, CASE WHEN isfinite(CAST(liq_um AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_barrio' AS col_a, 'id_comuna' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(id_comuna AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_barrio' AS col_a, 'indice_gse' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_barrio' AS col_a, 'n_habitantes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_barrio' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_barrio' AS col_a, 'superficie_km2' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_barrio' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_barrio' AS col_a, 'uf' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_barrio' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_barrio' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_barrio' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_barrio' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_barrio' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(id_barrio AS DOUBLE) END, CASE WHEN isfinite(CAST(id_barrio AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_comuna' AS col_a, 'indice_gse' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END, CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(indice_gse AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_comuna' AS col_a, 'n_habitantes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END, CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_comuna' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END, CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_comuna' AS col_a, 'superficie_km2' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END, CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_comuna' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END, CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_comuna' AS col_a, 'uf' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END, CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_comuna' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END, CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_comuna' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END, CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_comuna' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END, CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_comuna' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END, CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'id_comuna' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(id_comuna AS DOUBLE) END, CASE WHEN isfinite(CAST(id_comuna AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'indice_gse' AS col_a, 'n_habitantes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END, CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_habitantes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'indice_gse' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END, CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'indice_gse' AS col_a, 'superficie_km2' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END, CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'indice_gse' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END, CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'indice_gse' AS col_a, 'uf' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END, CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'indice_gse' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END, CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'indice_gse' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END, CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'indice_gse' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END, CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'indice_gse' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END, CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'indice_gse' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(indice_gse AS DOUBLE) END, CASE WHEN isfinite(CAST(indice_gse AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_habitantes' AS col_a, 'n_ptos_interes' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(n_ptos_interes AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_habitantes' AS col_a, 'superficie_km2' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_habitantes' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_habitantes' AS col_a, 'uf' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_habitantes' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_habitantes' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_habitantes' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_habitantes' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_habitantes' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(n_habitantes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_habitantes AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_ptos_interes' AS col_a, 'superficie_km2' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(superficie_km2 AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_ptos_interes' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_ptos_interes' AS col_a, 'uf' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_ptos_interes' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_ptos_interes' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_ptos_interes' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_ptos_interes' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'n_ptos_interes' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(n_ptos_interes AS DOUBLE) END, CASE WHEN isfinite(CAST(n_ptos_interes AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'superficie_km2' AS col_a, 'densidad_hab' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END, CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(densidad_hab AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'superficie_km2' AS col_a, 'uf' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END, CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'superficie_km2' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END, CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'superficie_km2' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END, CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'superficie_km2' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END, CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'superficie_km2' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END, CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'superficie_km2' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(superficie_km2 AS DOUBLE) END, CASE WHEN isfinite(CAST(superficie_km2 AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'densidad_hab' AS col_a, 'uf' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END, CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(uf AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'densidad_hab' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END, CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'densidad_hab' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END, CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'densidad_hab' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END, CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'densidad_hab' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END, CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'densidad_hab' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(densidad_hab AS DOUBLE) END, CASE WHEN isfinite(CAST(densidad_hab AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'uf' AS col_a, 'dolar' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(uf AS DOUBLE) END, CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(dolar AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'uf' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(uf AS DOUBLE) END, CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'uf' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(uf AS DOUBLE) END, CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'uf' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(uf AS DOUBLE) END, CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'uf' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(uf AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(uf AS DOUBLE) END, CASE WHEN isfinite(CAST(uf AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'dolar' AS col_a, 'ipc' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END, CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(ipc AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'dolar' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END, CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'dolar' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END, CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'dolar' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(dolar AS DOUBLE) END, CASE WHEN isfinite(CAST(dolar AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'ipc' AS col_a, 'imacec' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END, CASE WHEN isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(imacec AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'ipc' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END, CASE WHEN isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'ipc' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(ipc AS DOUBLE) END, CASE WHEN isfinite(CAST(ipc AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'imacec' AS col_a, 'tpm' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END, CASE WHEN isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tpm AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'imacec' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(imacec AS DOUBLE) END, CASE WHEN isfinite(CAST(imacec AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
UNION ALL
SELECT 'tpm' AS col_a, 'tasa_desempleo' AS col_b, COUNT(*) FILTER (WHERE isfinite(CAST(tpm AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE isfinite(CAST(tpm AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE))) >= 2
             AND STDDEV_SAMP(CASE WHEN isfinite(CAST(tpm AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END) > 0 AND STDDEV_SAMP(CASE WHEN isfinite(CAST(tpm AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) > 0
            THEN CORR(CASE WHEN isfinite(CAST(tpm AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tpm AS DOUBLE) END, CASE WHEN isfinite(CAST(tpm AS DOUBLE)) AND isfinite(CAST(tasa_desempleo AS DOUBLE)) THEN CAST(tasa_desempleo AS DOUBLE) END) END AS r
FROM e
