WITH s AS (
  SELECT coalesce(sum(expected_material_cost), 0.0) AS em, coalesce(sum(material_cost), 0.0) AS am,
    coalesce(sum(expected_labor_cost), 0.0) AS el,
    coalesce(sum(overtime_cost), 0.0) + coalesce(sum(actual_quantity), 0) * 5.0::DOUBLE AS al,
    coalesce(sum(expected_energy_cost), 0.0) AS ee, coalesce(sum(energy_cost), 0.0) AS ae,
    coalesce(sum(expected_maintenance_cost), 0.0) AS ex, coalesce(sum(maintenance_cost), 0.0) AS ax
  FROM leak
)
SELECT 'Material' AS category, em AS expected, am AS actual FROM s UNION ALL
SELECT 'Labor', el, al FROM s UNION ALL
SELECT 'Energy', ee, ae FROM s UNION ALL
SELECT 'Maintenance', ex, ax FROM s
