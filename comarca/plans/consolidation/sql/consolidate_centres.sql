WITH RECURSIVE contacts AS (
    SELECT centre_id, as_integer(province_code) AS province_id, department, field_name,
           if(field_name = 'address', folded(repaired), repaired) AS contact,
           folded(centre_name) AS name
    FROM clean_centres
    JOIN centre_cells USING (centre_id)
    WHERE field_name IN ('address', 'phone')
        AND NOT (is_missing(repaired) OR is_missing(department) OR is_missing(centre_name))
), pairs AS (
    -- levenshtein() counts bytes, so the characters of each pair are first given one-byte codes.
    SELECT a.centre_id AS one, b.centre_id AS other, a.name AS name_a, b.name AS name_b,
           list_distinct(split(a.name || b.name, '')) AS alphabet
    FROM contacts a
    JOIN contacts b USING (province_id, department, field_name, contact)
), links AS MATERIALIZED (
    SELECT DISTINCT one, other
    FROM pairs
    WHERE levenshtein(in_alphabet(name_a), in_alphabet(name_b)) <= 2
), reach AS (
    SELECT centre_id, centre_id AS reached FROM clean_centres
    UNION
    SELECT centre_id, other FROM reach JOIN links ON one = reached
), members AS (
    SELECT *, count(*) OVER (PARTITION BY master_id, name) AS uses
    FROM (SELECT centre_id, min(reached) AS master_id FROM reach GROUP BY centre_id)
    JOIN build_centres USING (centre_id)
), masters AS (
    SELECT master_id, count(*) AS records, first(name ORDER BY uses DESC, centre_id) AS name,
           arg_max(capacity, centre_id) AS capacity, max(department_id) AS department_id
    FROM members
    GROUP BY master_id
)
SELECT centre_id, masters.*
FROM members
JOIN masters USING (master_id)
