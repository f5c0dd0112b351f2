-- uses: city_chronological, forecast_frame
WITH points AS (
    SELECT city, y, (epoch_us(ds) - epoch_us(TIMESTAMP '2024-01-31')) / 1e6 AS x
    FROM city_chronological
    WHERE y IS NOT NULL
), lines AS (
    SELECT city, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
           regr_slope(y, x) AS slope, regr_sxx(y, x) AS sxx
    FROM points
    GROUP BY city
), residuals AS (
    SELECT city, sum((y - mean_y - slope * (x - mean_x)) ** 2) AS squares
    FROM points JOIN lines USING (city)
    GROUP BY city
), predicted AS (
    SELECT city, ds, is_future,
           (epoch_us(ds) - epoch_us(TIMESTAMP '2024-01-31')) / 1e6 - mean_x AS dx,
           mean_y + slope * dx AS yhat,
           1.2816 * sqrt(squares / (n - 2)) * sqrt(1 + 1 / n + dx * dx / sxx) AS margin
    FROM forecast_frame JOIN lines USING (city) JOIN residuals USING (city)
)
SELECT city, ds, is_future, yhat, yhat - margin AS yhat_lower, yhat + margin AS yhat_upper
FROM predicted
