SELECT machine_id,
  array_to_string(list_transform(string_split(trim(machine_type), ' '),
    lambda w: upper(w[1]) || lower(w[2:])), ' ') AS machine_type,
  installation_date, maintenance_interval_days, department, plant_code, listings
FROM (
  SELECT *, count(*) OVER (PARTITION BY machine_id) AS listings FROM dim_machine
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY installation_date DESC NULLS LAST,
    trim(machine_type), maintenance_interval_days, department, plant_code) = 1
)
