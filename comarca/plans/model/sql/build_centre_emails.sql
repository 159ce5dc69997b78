SELECT centre_id, unnest(if(len(found) = 0, [NULL], found)) AS email
FROM (SELECT centre_id, emails_in(email_text) AS found FROM centres_before_aliases)
