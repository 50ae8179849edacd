-- uses: daily_measures
SELECT pId, date, measure, value
FROM (SELECT * REPLACE (rating::DOUBLE AS rating) FROM daily_measures)
UNPIVOT (value FOR measure IN (rating, steps, sleep))
