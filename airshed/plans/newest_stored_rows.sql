-- One stored row per (city, timestamp): the one with the greatest record id.
SELECT * FROM aqi_features
QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY _id DESC) = 1
