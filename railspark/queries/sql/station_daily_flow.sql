with paid as (select * from ticket where ticket_status = 'PAID'),
calls as (
    select * from travel_route join station on station_id = travel_station_stop_id
),
events as (
    select travel_id, start_stop_number as travel_stop_number, true as boards from paid
    union all
    select travel_id, end_stop_number, false from paid
)
select station_id,
    (travel_departure + to_minutes(coalesce(if(boards, departure_offset, arrival_offset), 0)))::date
        as flow_date,
    station_name, count(*) filter (boards) as boardings, count(*) filter (not boards) as alightings
from events
join calls using (travel_id, travel_stop_number)
join travel using (travel_id)
where travel_departure is not null
group by all
