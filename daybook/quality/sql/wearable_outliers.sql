-- uses: daily_values
WITH centred AS (
    SELECT *, median(value) OVER own AS median
    FROM daily_values
    WHERE measure <> 'rating'
    WINDOW own AS (PARTITION BY pId, measure)
    QUALIFY count(*) OVER own >= 7
)
SELECT
    pId, measure, date, value, median,
    median(abs(value - median)) OVER (PARTITION BY pId, measure) AS mad
FROM centred
QUALIFY mad > 0 AND abs(value - median) > 5 * mad
