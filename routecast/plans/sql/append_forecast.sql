-- History followed by the baseline forecast for every route.
SELECT origin, destination, day, demand, false AS is_forecast FROM dense
UNION ALL
SELECT origin, destination, day, forecast, true FROM baseline
