-- uses: measured_rentals
WITH lengths AS (
    SELECT car_model, ending, (date_diff('second', start_time, measured_to) + 3599) // 3600 AS hours
    FROM measured_rentals
    WHERE ending <> 'replaced'
), risks AS (
    SELECT car_model, hours, (sum(count(*)) OVER (PARTITION BY car_model ORDER BY hours DESC))::BIGINT AS at_risk,
        count(*) FILTER (ending = 'released') AS released
    FROM lengths
    GROUP BY car_model, hours
)
SELECT *, product(1 - released / at_risk) OVER (PARTITION BY car_model ORDER BY hours) AS survival
FROM risks
WHERE released > 0
