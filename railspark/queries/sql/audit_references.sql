with links(link, value, known) as (
    select 'travel_route.travel_id', travel_id,
        travel_id in (select travel_id from travel)
    from travel_route
    union all
    select 'travel_route.travel_station_stop_id', travel_station_stop_id,
        travel_station_stop_id in (select station_id from station)
    from travel_route
    union all
    select 'seat.travel_id', travel_id,
        travel_id in (select travel_id from travel)
    from seat
    union all
    select 'passenger_profile.user_id', user_id,
        user_id in (select user_id from user_account)
    from passenger_profile
    union all
    select 'ticket.travel_id', travel_id,
        travel_id in (select travel_id from travel)
    from ticket
    union all
    select 'ticket.profile_id', profile_id,
        profile_id in (select profile_id from passenger_profile)
    from ticket
    union all
    select 'ticket.seat_id', seat_id,
        seat_id in (select seat_id from seat)
    from ticket
    union all
    select 'ticket.start_stop_number', start_stop_number,
        start_stop_number in (
            select travel_stop_number from travel_route where travel_id = ticket.travel_id
        )
    from ticket
    union all
    select 'ticket.end_stop_number', end_stop_number,
        end_stop_number in (
            select travel_stop_number from travel_route where travel_id = ticket.travel_id
        )
    from ticket
    union all
    select 'seat_reservation.seat_id', seat_id,
        seat_id in (select seat_id from seat)
    from seat_reservation
    union all
    select 'seat_reservation.profile_id', profile_id,
        profile_id in (select profile_id from passenger_profile)
    from seat_reservation
    union all
    select 'seat_reservation.ticket_id', ticket_id,
        ticket_id in (select ticket_id from ticket)
    from seat_reservation
)
select link, count(*) as total_rows, count(*) - count(value) as null_rows,
    count(value) filter (not known) as broken_rows
from links
group by all
