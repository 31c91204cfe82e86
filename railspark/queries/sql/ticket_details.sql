with calls as (
    select * from travel_route join station on station_id = travel_station_stop_id
)
select ticket_id, ticket_status, ticket_price, departure_date, ticket_created_at, profile_id,
    profile_first_name, profile_last_name, user_email, ticket.travel_id, travel_train,
    a.station_name as departure_station, a.station_city as departure_city,
    b.station_name as arrival_station, b.station_city as arrival_city,
    (select seat_number from seat where seat.seat_id = ticket.seat_id) as seat_number,
    start_stop_number, end_stop_number
from ticket
join passenger_profile using (profile_id)
join user_account using (user_id)
join travel using (travel_id)
join calls a on a.travel_id = ticket.travel_id and a.travel_stop_number = start_stop_number
join calls b on b.travel_id = ticket.travel_id and b.travel_stop_number = end_stop_number
