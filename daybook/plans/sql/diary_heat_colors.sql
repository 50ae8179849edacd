-- uses: phase1_diary, phase2_diary
WITH cells AS (
    SELECT DISTINCT pId, phase, date, measure, value
    FROM (
        SELECT pId, 1 AS phase, date, goodness::DOUBLE AS goodness, steps, sleep FROM phase1_diary
        UNION ALL
        SELECT pId, 2, date, goodness, steps, sleep FROM phase2_diary
    ) UNPIVOT INCLUDE NULLS (value FOR measure IN (goodness, steps, sleep))
),
placed AS (
    SELECT
        *,
        CASE
            WHEN value IS NULL THEN NULL
            WHEN measure = 'goodness' THEN if(value BETWEEN 0 AND 10, value / 10, NULL)
            WHEN min(value) OVER own = max(value) OVER own THEN 0
            ELSE (value - min(value) OVER own) / (max(value) OVER own - min(value) OVER own)
        END AS position
    FROM cells
    WINDOW own AS (PARTITION BY pId, phase, measure)
),
anchors (for_rating, weight, low, middle, high) AS (
    VALUES
    (true, 65536, 255, 255, 76), (true, 256, 82, 193, 175), (true, 1, 82, 8, 80),
    (false, 65536, 255, 92, 40), (false, 256, 255, 107, 53), (false, 1, 255, 192, 147)
),
palettes AS (
    SELECT
        for_rating, weight,
        list_transform(range(11), lambda i: round(
            if(i <= 5, low + (middle - low) * i / 5, middle + (high - middle) * (i - 5) / 5)
        )) AS levels
    FROM anchors
),
channels AS (
    SELECT
        placed.*, weight,
        least(floor(position * 10), 9)::INT AS i,
        round_even(levels[i + 1] + (levels[i + 2] - levels[i + 1]) * (position * 10 - i), 0)
            AS level
    FROM placed
    JOIN palettes ON for_rating = (measure = 'goodness')
)
SELECT
    pId, phase, date, measure, value, position,
    coalesce(format('#{:06x}', sum(level * weight)::BIGINT), '#ffffff') AS color
FROM channels
GROUP BY ALL
