with calls as (
    select * from travel_route join station on station_id = travel_station_stop_id
)
select reservation_id, status, created_at, expires_at,
    epoch_us(expires_at) - epoch_us(timestamp '2025-02-10 09:00:00') as time_remaining_us,
    start_stop_number, end_stop_number, profile_id, profile_first_name, profile_last_name, seat_id,
    seat_number, seat.travel_id, travel_train, travel_departure,
    a.station_name as from_station, a.station_city as from_city,
    b.station_name as to_station, b.station_city as to_city
from seat_reservation
join passenger_profile using (profile_id)
join seat using (seat_id)
join travel using (travel_id)
join calls a on a.travel_id = seat.travel_id and a.travel_stop_number = start_stop_number
join calls b on b.travel_id = seat.travel_id and b.travel_stop_number = end_stop_number
where status = 'HELD' and time_remaining_us > 0
