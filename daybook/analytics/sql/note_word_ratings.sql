WITH uses AS (
    SELECT
        pId, goodnessScore, unnest(list_distinct(regexp_extract_all(lower(note), '\p{L}+'))) AS word
    FROM survey_responses
    WHERE sId IN ('DAILY', 'EVENING') AND pId IS NOT NULL AND goodnessScore BETWEEN 0 AND 10
)
SELECT
    word, count(*) AS n_notes, count(DISTINCT pId) AS n_participants,
    avg(goodnessScore) AS mean_goodness
FROM uses
GROUP BY word
