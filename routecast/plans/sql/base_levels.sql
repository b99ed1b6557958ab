-- Recent, overall and blended level of every route.
SELECT origin, destination, recent, overall, 0.7e0 * recent + 0.3e0 * overall AS level FROM route_stats
