SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, change_kind, count(*) AS updates,
       count(DISTINCT school_id) AS schools,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_updates
FROM valid_school_updates
GROUP BY ALL
