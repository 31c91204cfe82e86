WITH cancelled AS (
    SELECT * FROM travel
    WHERE CAST(travel_departure AS DATE) BETWEEN DATE '2025-02-11' AND DATE '2025-02-13'
),
judged AS (
    SELECT ticket_id, profile.user_id, user_balance,
           CASE WHEN boarding.travel_id IS NULL THEN 'START_MISSING'
                WHEN alighting.travel_id IS NULL THEN 'END_MISSING'
                WHEN end_stop_number <= start_stop_number THEN 'STOP_ORDER'
                WHEN travel_departure < TIMESTAMP '2025-02-10 09:00:00' THEN 'DEPARTED'
                WHEN seat.travel_id != ticket.travel_id THEN 'SEAT_MISMATCH'
                WHEN user_balance IS NULL THEN 'NO_USER' END AS reason,
           if(reason IS NULL, coalesce(ticket_price, 0), NULL) AS refund
    FROM ticket
    JOIN cancelled ON cancelled.travel_id = ticket.travel_id
    LEFT JOIN travel_route boarding
        ON boarding.travel_id = ticket.travel_id AND boarding.travel_stop_number = start_stop_number
    LEFT JOIN travel_route alighting
        ON alighting.travel_id = ticket.travel_id AND alighting.travel_stop_number = end_stop_number
    LEFT JOIN seat ON seat.seat_id = ticket.seat_id
    LEFT JOIN passenger_profile profile ON profile.profile_id = ticket.profile_id
    LEFT JOIN user_account account ON account.user_id = profile.user_id
    WHERE ticket_status = 'PAID'
),
released AS (
    SELECT ticket_id, count(*) AS n
    FROM seat_reservation JOIN seat USING (seat_id) JOIN cancelled USING (travel_id)
    WHERE status IN ('HELD', 'PURCHASED')
    GROUP BY ticket_id
)
SELECT ticket_id, user_id, reason, CAST(refund AS DECIMAL(10, 2)) AS refund,
       CAST(if(reason IS NULL, user_balance + sum(refund) OVER (PARTITION BY user_id), NULL)
            AS DECIMAL(20, 2)) AS balance_after,
       coalesce(n, 0) AS cancelled_reservations
FROM judged LEFT JOIN released USING (ticket_id)
