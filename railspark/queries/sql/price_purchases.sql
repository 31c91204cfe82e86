with requests as (
    select distinct request_id, requested_at, reservation_id from booking_request
    where request_kind = 'BUY' and hold_request_id is null
),
quotes as (
    select requests.*, 10 * (end_stop_number::bigint - start_stop_number) as amount, case
        when r.reservation_id is null then 'NO_RESERVATION'
        when status <> 'HELD' then 'ALREADY_PROCESSED'
        when expires_at < requested_at then 'HOLD_EXPIRED'
        when boarding.travel_id is null then 'START_MISSING'
        when alighting.travel_id is null then 'END_MISSING'
        when end_stop_number <= start_stop_number then 'STOP_ORDER'
        when travel_departure < requested_at then 'DEPARTED'
    end as reason
    from requests left join seat_reservation r on r.reservation_id = requests.reservation_id
    left join seat on seat.seat_id = r.seat_id
    left join travel on travel.travel_id = seat.travel_id
    left join travel_route boarding
        on boarding.travel_id = seat.travel_id and boarding.travel_stop_number = start_stop_number
    left join travel_route alighting
        on alighting.travel_id = seat.travel_id and alighting.travel_stop_number = end_stop_number
)
select request_id, reservation_id, if(reason is null, amount, null)::decimal(20, 2) as price, reason
from quotes
