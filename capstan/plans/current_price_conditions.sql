-- Open-ended general PR00 prices.

SELECT a.matnr, a.vkorg, a.datab, a.knumh, k.kopos, k.kbetr, k.konwa
FROM a909 a JOIN konp k ON a.knumh = k.knumh
WHERE a.datbi = '99991231' AND a.kschl = 'PR00' AND k.kunnr = ''
