-- Every route on every calendar day, zero-filled.
SELECT origin, destination, day, demand FROM dense
