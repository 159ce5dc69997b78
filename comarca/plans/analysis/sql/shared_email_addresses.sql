WITH uses AS (
    SELECT email AS address, centre_id FROM build_centre_emails WHERE email IS NOT NULL
    UNION ALL BY NAME
    SELECT unnest(emails_in(email_text)) AS address, as_id(school_code) AS school_id
    FROM school_rows
)
SELECT lower(address) AS email, count(DISTINCT centre_id) AS centres,
       count(DISTINCT school_id) AS schools
FROM uses
GROUP BY email
HAVING centres + schools >= 2
