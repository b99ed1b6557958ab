-- Mean daily demand of every route over the whole calendar.
SELECT origin, destination, overall FROM route_stats
