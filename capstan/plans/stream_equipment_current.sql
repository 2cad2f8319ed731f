-- Current segment per equipment once every segment has arrived.
SELECT DISTINCT * FROM equz WHERE datbi = '99991231'
