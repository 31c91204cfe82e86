select travel_train, count(*) as total_seats, count(reservation_id) as reserved_seats
from seat
join travel using (travel_id)
left join seat_reservation using (seat_id)
group by all
