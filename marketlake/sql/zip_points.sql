-- uses: zip_centroids
SELECT zip_code_prefix,
       6371.0 * cos(radians(lat)) * cos(radians(lng)) AS x,
       6371.0 * cos(radians(lat)) * sin(radians(lng)) AS y,
       6371.0 * sin(radians(lat)) AS z
FROM zip_centroids
