-- The nine chains of the default rules that start at downtime, written out: their factors times unit costs.
WITH flags AS (
  SELECT run_id, machine_id, downtime_hrs AS d,
    coalesce(overtime_hours > 0, FALSE)::INT AS o, coalesce(rejected_units > 0, FALSE)::INT AS r,
    coalesce(rework_units > 0, FALSE)::INT AS w, coalesce(material_waste > 0, FALSE)::INT AS m,
    coalesce(maintenance_cost > 0, FALSE)::INT AS c
  FROM runs
),
losses AS (
  SELECT run_id, machine_id, 200.0::DOUBLE * d AS direct_loss,
    d * (0.3::DOUBLE * 300 * o + 0.2::DOUBLE * 50 * r + 0.1::DOUBLE * c) AS first_loss,
    d * (0.2::DOUBLE * 0.8 * 40 * r * w + 0.2::DOUBLE * 0.4 * 10 * r * m + 0.3::DOUBLE * 0.1 * 50 * o * r
      + 0.3::DOUBLE * 0.1 * 0.8 * 40 * o * r * w + 0.3::DOUBLE * 0.1 * 0.4 * 10 * o * r * m) AS later_loss
  FROM flags
)
SELECT *, direct_loss + first_loss + later_loss AS total_loss FROM losses
