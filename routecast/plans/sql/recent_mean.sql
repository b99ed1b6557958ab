-- Mean daily demand of every route over the last 28 calendar days.
SELECT origin, destination, recent FROM route_stats
