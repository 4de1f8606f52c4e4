SELECT id_etab, row_number() OVER (PARTITION BY id_etab ORDER BY round(distance_m, 3), neighbour_id)::INT AS rank,
       neighbour_id, distance_m
FROM distances
WHERE distance_m <= 500
QUALIFY rank <= 5
