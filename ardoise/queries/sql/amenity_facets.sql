SELECT ['area_price', 'area', 'price', 'all'][grouping(area, price_level) + 1] AS grain, area, price_level, amenity,
       count(*) FILTER (flag) AS n_true, count(*) FILTER (NOT flag) AS n_false,
       count(*) FILTER (flag IS NULL) AS n_unknown, avg(flag::INT) AS share_true
FROM establishments JOIN amenities USING (id_etab)
GROUP BY amenity, CUBE (area, price_level)
