select travel_id, travel_train, travel_departure, seat_id, seat_number,
    count(*) filter (status = 'HELD' and expires_at > timestamp '2025-02-10 09:00:00')
        as active_holds,
    count(*) filter (status = 'PURCHASED') as purchased_count,
    count(*) filter (status in ('EXPIRED', 'CANCELLED')) as released_count
from seat
join travel using (travel_id)
left join seat_reservation using (seat_id)
group by all
