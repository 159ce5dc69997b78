WITH cells AS (
    SELECT 'schools' AS register, source_file, row_no, email_text FROM school_rows
    UNION ALL
    SELECT 'centres', source_file, row_no, email_text FROM centre_rows
), read AS (
    -- With each address reduced to its "@", what clings to that sign is what extraction left out.
    SELECT *, regexp_replace(
        email_text, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}', '@', 'g'
    ) AS leftover
    FROM cells
)
SELECT * EXCLUDE (leftover),
       CASE WHEN email_text NOT LIKE '%@%' THEN 'no_address'
            WHEN regexp_matches(
                     email_text, '([^\x00-\x7F\PL]|\pM)[\pL\pM\pN._%+''’&*=!#$?^~-]*@'
                         || '|@[\pL\pM\pN._-]*([^\x00-\x7F\PL]|\pM)'
                 ) THEN 'foreign_letter'
            WHEN len(emails_in(email_text)) < len(split(email_text, '@')) - 1
                THEN if(regexp_matches(email_text, ' @|@ '), 'space_at_sign', 'incomplete_address')
            WHEN regexp_matches(leftover, '[\pL\pN][._%+''’&*=!#$?^~-]*@|@[._-]*[\pL\pN@]')
                THEN 'cut_short' END AS problem
FROM read
WHERE NOT is_missing(email_text) AND problem IS NOT NULL
