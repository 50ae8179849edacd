-- uses: metric_values, value_boxes
SELECT metric_values.value + 0 AS value, count(*) AS n_boxes, value_boxes.value AS shown
FROM metric_values
JOIN value_boxes USING (pId, phase, variable)
GROUP BY ALL
