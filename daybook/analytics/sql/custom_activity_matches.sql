-- uses: spelled_names
SELECT
    own.name AS user_name,
    shared.name AS shared_name,
    levenshtein(own.spelling, shared.spelling)::INT AS distance,
    own.n_user_rows AS n_rows
FROM spelled_names own
JOIN spelled_names shared
    ON length(shared.name) BETWEEN length(own.name) - 2 AND length(own.name) + 2
WHERE own.n_user_rows > 0 AND shared.n_rows > shared.n_user_rows AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY own.name ORDER BY distance, shared.name) = 1
