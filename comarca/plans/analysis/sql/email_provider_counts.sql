WITH found AS (
    SELECT 'schools' AS register, source_file, row_no, unnest(emails_in(email_text)) AS email
    FROM school_rows
    UNION ALL
    SELECT 'centres', source_file, row_no, unnest(emails_in(email_text)) FROM centre_rows
)
SELECT register, provider_of(email) AS provider, count(*) AS addresses,
       count(DISTINCT (source_file, row_no)) AS row_count,
       row_number() OVER (PARTITION BY register ORDER BY addresses DESC, provider) AS position
FROM found
GROUP BY register, provider
