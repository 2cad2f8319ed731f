-- Class-23 values with decoded attribute names.

SELECT *, CAST(TRY_CAST(atinn AS DECIMAL(38,0)) AS BIGINT) AS atinn_number,
       CASE WHEN TRY_CAST(atinn AS DECIMAL(38,0)) = 444 THEN 'Spare Parts Attribute 1 = Operation Consumables' WHEN TRY_CAST(atinn AS DECIMAL(38,0)) = 409 THEN 'Spare Parts Attribute 2 = Operation Back-up' WHEN TRY_CAST(atinn AS DECIMAL(38,0)) = 524 THEN 'Spare Parts Attribute 3 = Maintenance consumable' WHEN TRY_CAST(atinn AS DECIMAL(38,0)) = 518 THEN 'Spare Parts Attribute 4 = Replacement Parts' WHEN TRY_CAST(atinn AS DECIMAL(38,0)) = 477 THEN 'Spare Parts Attribute 5 = Contingency Parts' WHEN TRY_CAST(atinn AS DECIMAL(38,0)) = 529 THEN 'Spare Parts Attribute 6 = Capital Spares' WHEN TRY_CAST(atinn AS DECIMAL(38,0)) = 16648 THEN 'Spare Parts Attribute 7' WHEN TRY_CAST(atinn AS DECIMAL(38,0)) = 16649 THEN 'Spare Parts Attribute 9' END AS attribute
FROM (SELECT DISTINCT objek, atinn, klart, atflv FROM ausp
      WHERE TRY_CAST(klart AS DECIMAL(38,0)) = 23) d
