-- uses: rental_periods
WITH weeks AS (
    SELECT DISTINCT renter_name, date_trunc('week', start_time)::DATE AS week
    FROM rental_periods
    WHERE renter_name IS NOT NULL
), members AS (
    SELECT renter_name, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY renter_name
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS renters, cohort_size,
    count(*) / cohort_size AS retention
FROM weeks JOIN members USING (renter_name)
GROUP BY cohort_week, week, cohort_size
