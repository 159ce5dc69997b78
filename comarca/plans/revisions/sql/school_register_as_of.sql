-- The register is worked out afresh for the end of each month.
WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(changed_at))) AS changed_in
    FROM school_timeline
), months AS (
    SELECT unnest(generate_series(min(changed_in), max(changed_in), INTERVAL 1 MONTH)) AS month
    FROM dated
), registers AS (
    SELECT month, province, department, school_id
    FROM months
    JOIN dated ON changed_in IS NULL OR changed_in <= month
    QUALIFY present AND row_number() OVER (
        PARTITION BY month, school_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT last_day(month) AS month_end, province, department, count(school_id) AS schools
FROM months
CROSS JOIN (
    SELECT province, department FROM registers
    UNION
    SELECT province, department FROM dedupe_school_register
)
LEFT JOIN registers USING (month, province, department)
GROUP BY ALL
