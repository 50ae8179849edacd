SELECT pId, date, fitbitDataType, value, format('{:,}', round_even(value, 0)::BIGINT) AS shown
FROM fitbit_data
WHERE fitbitDataType IN ('steps', 'sleep')
