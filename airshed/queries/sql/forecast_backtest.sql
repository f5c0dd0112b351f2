-- uses: indexed_city_readings
WITH points AS (
    SELECT city, aqi_value, (floor(hour / 6)::BIGINT + 1) * 6 AS origin,
           (epoch_us(recorded_at) - origin * 3600000000) / 3600e6 AS x
    FROM indexed_city_readings
), lines AS (
    SELECT city, origin, regr_intercept(aqi_value, x) AS intercept,
           regr_slope(aqi_value, x) AS slope, avg(aqi_value) AS baseline
    FROM points
    GROUP BY ALL
    HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
), actuals AS (
    SELECT city, hour, avg(aqi_value) AS actual FROM indexed_city_readings GROUP BY ALL
), errors AS (
    SELECT city, (hour - origin + 1)::INTEGER AS horizon,
           intercept + slope * (horizon - 0.5) - actual AS miss, baseline - actual AS baseline_miss
    FROM lines JOIN actuals USING (city)
    WHERE hour BETWEEN origin AND origin + 5
)
SELECT city, horizon, count(*) AS cases, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(baseline_miss)) AS baseline_mae
FROM errors
GROUP BY ALL
