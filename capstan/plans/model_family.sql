-- Model family per equipment.
SELECT equnr, typbz,
       CASE WHEN typbz LIKE 'SGT%' THEN left(replace(typbz, ' ', ''), 7)
            WHEN typbz = '' THEN '' ELSE 'Other' END AS top_model
FROM equi
