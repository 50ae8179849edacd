-- uses: calendar_answers
WITH participants AS (
    SELECT phaseId, coalesce(max(phase_day) FILTER (answered), 0) AS duration, count(*) AS n_days
    FROM calendar_answers
    GROUP BY pId, phaseId
),
steps AS (
    SELECT
        phaseId, duration,
        (
            SELECT count(*) FROM participants other
            WHERE other.phaseId = p.phaseId AND other.duration >= p.duration
        ) AS n_at_risk,
        count(*) FILTER (n_days - duration >= 7) AS n_dropouts,
        count(*) FILTER (n_days - duration < 7) AS n_censored
    FROM participants p
    GROUP BY phaseId, duration
)
SELECT
    *,
    product(1 - n_dropouts / n_at_risk) OVER (PARTITION BY phaseId ORDER BY duration) AS retention
FROM steps
