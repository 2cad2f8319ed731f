-- Open-ended equipment segments, exact repeats once.
SELECT DISTINCT * FROM equz WHERE datbi = '99991231'
