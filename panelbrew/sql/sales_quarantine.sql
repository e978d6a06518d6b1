-- Failing rows with the first failed rule.
SELECT * FROM (SELECT *, CASE WHEN id_categoria IS NULL THEN 'null_category'
            WHEN id_cliente IS NULL THEN 'null_customer'
            WHEN NOT (id_periodo BETWEEN 100001 AND 999912 AND id_periodo % 100 BETWEEN 1 AND 12) THEN 'bad_period'
            WHEN (id_periodo // 100) * 12 + id_periodo % 100 > year(fecha_carga) * 12 + month(fecha_carga) THEN 'future_period'
            WHEN liq_um IS NULL OR isnan(liq_um) THEN 'missing_volume'
       END AS reason FROM venta_historica) WHERE reason IS NOT NULL
