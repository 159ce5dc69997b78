-- The register is worked out afresh just before and just after each month.
WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_in
    FROM school_timeline
), cuts AS (
    SELECT DISTINCT received_in AS batch_month, unnest([0, 1]) AS is_after
    FROM dated
    WHERE received_in IS NOT NULL
), registers AS (
    SELECT batch_month, is_after, province, department
    FROM cuts
    JOIN dated ON received_in IS NULL OR received_in < batch_month + is_after
    QUALIFY present AND row_number() OVER (
        PARTITION BY batch_month, is_after, school_id
        ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT batch_month, province, department, count(*) FILTER (is_after = 0) AS schools_before,
       count(*) FILTER (is_after = 1) AS schools_after
FROM registers
GROUP BY ALL
HAVING schools_before <> schools_after
