WITH details AS (
    SELECT source_file, header_row_no AS row_no, as_number(pct) AS share
    FROM labelled_census_rows
    JOIN census_rows USING (source_file, row_no)
    WHERE role = 'detail'
), shares AS (
    SELECT source_file, row_no, count(*) AS given, sum(round(share * 1e9)::BIGINT) AS billionths
    FROM details
    WHERE share BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT source_file, row_no, area, detail_sum, stated_total,
       if(given = details, billionths / 1e9, NULL) AS listed_share,
       detail_sum / nullif(listed_share, 0) AS implied_total,
       CASE WHEN listed_share IS NULL THEN 'no_shares'
            WHEN billionths < 1000000000 - 5000 * details THEN 'rows_lost'
            WHEN billionths > 1000000000 + 5000 * details THEN 'rows_repeated'
            WHEN stated_total IS NULL THEN 'total_absent'
            ELSE 'total_wrong' END AS finding
FROM census_total_check
LEFT JOIN shares USING (source_file, row_no)
WHERE status <> 'ok'
