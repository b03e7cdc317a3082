SELECT sum(total_production_cost) AS total_cost FROM runs
