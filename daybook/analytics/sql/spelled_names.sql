-- uses: normalized_catalog
-- DuckDB measures edits in bytes, so each code point is given a one-byte stand-in.
WITH names AS (
    SELECT name, count(*) AS n_rows, count(*) FILTER (source = 'user') AS n_user_rows
    FROM normalized_catalog
    GROUP BY name
),
alphabet AS (
    SELECT letter, chr((row_number() OVER (ORDER BY letter))::INT) AS stand_in
    FROM (SELECT DISTINCT unnest(regexp_extract_all(name, '(?s).')) AS letter FROM names)
)
SELECT
    *,
    translate(
        name,
        (SELECT string_agg(letter, '' ORDER BY letter) FROM alphabet),
        (SELECT string_agg(stand_in, '' ORDER BY letter) FROM alphabet)
    ) AS spelling
FROM names
