WITH named AS (
    SELECT school_id, province, department, folded(school_name) AS name,
           regexp_replace(school_name, '[^0-9]', '', 'g') AS digits
    FROM dedupe_school_register
    WHERE 's/d' NOT IN (school_name, province, department)
), pairs AS (
    -- levenshtein() counts bytes, so the characters of each pair are first given one-byte codes.
    SELECT a.school_id AS school_id_a, b.school_id AS school_id_b, a.name AS name_a,
           b.name AS name_b, list_distinct(split(a.name || b.name, '')) AS alphabet
    FROM named a
    JOIN named b USING (province, department, digits)
    WHERE a.school_id < b.school_id
)
SELECT school_id_a, school_id_b, levenshtein(in_alphabet(name_a), in_alphabet(name_b)) AS distance
FROM pairs
WHERE distance <= 2
