WITH owned AS (
    SELECT 'travel' AS table_name, travel_id FROM travel
    UNION ALL SELECT 'travel_route', travel_id FROM travel_route
    UNION ALL SELECT 'seat', travel_id FROM seat
    UNION ALL SELECT 'ticket', travel_id FROM ticket
    UNION ALL SELECT 'seat_reservation', travel_id
    FROM seat_reservation LEFT JOIN seat USING (seat_id)
)
SELECT table_name, CAST(travel_departure AS DATE) AS travel_date, count(*) AS row_count
FROM owned LEFT JOIN travel USING (travel_id)
GROUP BY ALL
