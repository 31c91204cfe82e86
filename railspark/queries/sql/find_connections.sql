with searches as (
    select distinct request_id, from_name, to_name, travel_date
    from lookup_request
    where request_kind = 'SEARCH'
        and trim(from_name, ' ') <> '' and trim(to_name, ' ') <> ''
        and lower(from_name) <> lower(to_name) and travel_date >= requested_at::date
),
calls as (
    select * from travel_route join station on station_id = travel_station_stop_id
),
legs as (
    select request_id, run.travel_id, travel_train, travel_departure,
        travel_departure + to_minutes(coalesce(b.arrival_offset, travel_duration))
            as arrival_datetime,
        travel_duration, a.station_name as from_station, b.station_name as to_station,
        a.travel_stop_number as start_stop, b.travel_stop_number as end_stop,
        (b.travel_price - a.travel_price)::decimal(10, 2) as price
    from travel run
    join calls a on a.travel_id = run.travel_id
    join calls b on b.travel_id = run.travel_id and a.travel_stop_number < b.travel_stop_number
    join searches on travel_date = travel_departure::date
        and lower(from_name) = lower(a.station_name) and lower(to_name) = lower(b.station_name)
),
capacity as (select travel_id, count(*) as seats from seat group by all),
taken as (
    select travel_id, start_stop, end_stop, count(distinct seat_id) as taken
    from (select distinct travel_id, start_stop, end_stop from legs)
    join seat using (travel_id)
    join seat_reservation using (seat_id)
    where status in ('HELD', 'PURCHASED')
        and start_stop_number < end_stop and end_stop_number > start_stop
    group by all
)
select legs.*, (coalesce(seats, 0) - coalesce(taken, 0))::int as available_seats
from legs
left join capacity using (travel_id)
left join taken using (travel_id, start_stop, end_stop)
