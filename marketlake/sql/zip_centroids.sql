-- uses: stg_geolocation
SELECT zip_code_prefix, avg(lat) AS lat, avg(lng) AS lng FROM stg_geolocation GROUP BY zip_code_prefix
