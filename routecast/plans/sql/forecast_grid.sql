-- Every route paired with every day of the 31-day horizon.
SELECT r.origin, r.destination, h.day FROM route_keys r CROSS JOIN horizon h
