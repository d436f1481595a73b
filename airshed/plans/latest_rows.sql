-- Per city the stored row with the greatest timestamp, then the greatest record id.
SELECT city, _id, timestamp, aqi, pm2_5, pm10, temperature, humidity
FROM aqi_features
QUALIFY row_number() OVER (PARTITION BY city ORDER BY timestamp DESC, _id DESC) = 1
