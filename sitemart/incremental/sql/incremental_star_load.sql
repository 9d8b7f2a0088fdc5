WITH winners AS (
  SELECT *
  FROM (SELECT *, unnest(range(increment_no, 4))::INTEGER AS as_of
        FROM judged_records JOIN landing_increments USING (received_at))
  QUALIFY src_order = max(src_order) OVER (PARTITION BY table_name, record_id, record_date, as_of)
), first_stored AS (
  SELECT *, min(as_of) FILTER (is_valid) OVER record AS first_increment,
         min(src_order) FILTER (is_valid) OVER record AS first_order
  FROM winners
  WINDOW record AS (PARTITION BY table_name, record_id, record_date)
  QUALIFY as_of = 3 AND first_increment IS NOT NULL
), stored AS MATERIALIZED (
  SELECT *, row_number() OVER (
              PARTITION BY table_name
              ORDER BY first_increment, if(members IS NULL, 0, first_order), record_id NULLS LAST
            ) AS own_key
  FROM first_stored
  QUALIFY is_valid
), links AS (
  SELECT fact.table_name, fact.own_key,
         map_from_entries(list((member.table_name, member.own_key::INTEGER))) AS keys,
         count(*) FILTER (member.first_increment > fact.increment_no) AS late_members
  FROM (SELECT *, unnest(map_entries(members)) AS named FROM stored) fact
  JOIN stored member
    ON member.table_name = named.key AND member.record_id IS NOT DISTINCT FROM named.value
  GROUP BY fact.table_name, fact.own_key
)
SELECT table_name, own_key, src_order, first_increment,
       keys['dim_project'] AS project_key, keys['dim_site'] AS site_key,
       keys['dim_contractor'] AS contractor_key, keys['dim_worker'] AS worker_key,
       keys['dim_equipment'] AS equipment_key, keys['dim_material'] AS material_key,
       strftime(own_date, '%Y%m%d')::INTEGER AS date_key,
       coalesce(late_members, 0)::INTEGER AS late_members
FROM stored LEFT JOIN links USING (table_name, own_key)
UNION ALL BY NAME
SELECT 'dim_date' AS table_name, strftime(own_date, '%Y%m%d')::BIGINT AS own_key,
       min(increment_no) AS first_increment, 0 AS late_members
FROM judged_records JOIN landing_increments USING (received_at)
WHERE own_date IS NOT NULL
GROUP BY own_date
