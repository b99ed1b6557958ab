-- Baseline forecast rows of the planning week 2026-05-11 to 2026-05-17.
SELECT origin, destination, day, forecast FROM baseline
WHERE day BETWEEN DATE '2026-05-11' AND DATE '2026-05-17'
