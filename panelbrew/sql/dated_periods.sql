-- Each month code and the first day of its month (null for codes that are not months).
SELECT id_periodo,
       CASE WHEN id_periodo BETWEEN 100001 AND 999912 AND id_periodo % 100 BETWEEN 1 AND 12 THEN make_date(id_periodo // 100, id_periodo % 100, 1) END AS periodo
FROM (SELECT DISTINCT id_periodo FROM venta_historica)
