WITH RECURSIVE links AS (
    SELECT DISTINCT a.centre_id AS one, b.centre_id AS other
    FROM build_centre_emails a
    JOIN build_centre_emails b ON lower(a.email) = lower(b.email)
), reach AS (
    SELECT centre_id, centre_id AS reached FROM build_centre_emails
    UNION
    SELECT centre_id, other FROM reach JOIN links ON one = reached
)
SELECT centre_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY centre_id
