-- Standard versus moving-average price.

SELECT matnr, bwkey, vprsv, stprs, verpr, CAST(verpr - stprs AS DECIMAL(12,2)) AS spread,
       CASE WHEN stprs <> 0 THEN CAST(verpr AS DOUBLE) / CAST(stprs AS DOUBLE) END AS ratio,
       CASE WHEN vprsv = 'S' THEN stprs WHEN vprsv = 'V' THEN verpr END AS controlling_price
FROM mbew WHERE bwtar = ''
