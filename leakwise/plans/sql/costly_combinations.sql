-- Every combination of conditions, its share of all leakage, and how it compares with each of its parts.
WITH known AS (SELECT * FROM leak WHERE total_leakage IS NOT NULL),
totals AS (
  SELECT machine_id AS a, product_id AS b, supplier_id AS c, shift AS d, department AS e, downtime_reason AS f,
    grouping(machine_id) AS ga, grouping(product_id) AS gb, grouping(supplier_id) AS gc, grouping(shift) AS gd,
    grouping(department) AS ge, grouping(downtime_reason) AS gf, count(*) AS runs, sum(total_leakage) AS x
  FROM known GROUP BY CUBE (machine_id, product_id, supplier_id, shift, department, downtime_reason)
),
combos AS (
  SELECT *, x / runs AS per_run, ga + gb + gc + gd + ge + gf AS dropped FROM totals
  WHERE (ga = 1 OR a IS NOT NULL) AND (gb = 1 OR b IS NOT NULL) AND (gc = 1 OR c IS NOT NULL)
    AND (gd = 1 OR d IS NOT NULL) AND (ge = 1 OR e IS NOT NULL) AND (gf = 1 OR f IS NOT NULL)
),
whole AS (SELECT x AS total, per_run AS mean FROM combos WHERE dropped = 6),
heavy AS (SELECT combos.*, total, mean FROM combos, whole WHERE dropped < 6 AND total > 0 AND x >= 0.01::DOUBLE * total),
parts AS (
  SELECT h.a, h.b, h.c, h.d, h.e, h.f, max(p.per_run) AS part
  FROM heavy h JOIN combos p ON p.dropped = h.dropped + 1
    AND (p.a IS NULL OR p.a = h.a) AND (p.b IS NULL OR p.b = h.b) AND (p.c IS NULL OR p.c = h.c)
    AND (p.d IS NULL OR p.d = h.d) AND (p.e IS NULL OR p.e = h.e) AND (p.f IS NULL OR p.f = h.f)
  GROUP BY ALL
)
SELECT h.a AS machine_id, h.b AS product_id, h.c AS supplier_id, h.d AS shift, h.e AS department,
  h.f AS downtime_reason, runs, x AS total_leakage, x / total AS share, per_run / mean AS uplift
FROM heavy h JOIN parts p ON h.a IS NOT DISTINCT FROM p.a AND h.b IS NOT DISTINCT FROM p.b
  AND h.c IS NOT DISTINCT FROM p.c AND h.d IS NOT DISTINCT FROM p.d AND h.e IS NOT DISTINCT FROM p.e
  AND h.f IS NOT DISTINCT FROM p.f
WHERE per_run >= 1.05::DOUBLE * part
