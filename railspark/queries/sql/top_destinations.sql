with calls as (
    select * from travel_route join station on station_id = travel_station_stop_id
),
flows as (
    select a.station_id as from_station_id, b.station_id as to_station_id, count(*) as tickets_sold
    from ticket t
    join calls a on a.travel_id = t.travel_id and a.travel_stop_number = start_stop_number
    join calls b on b.travel_id = t.travel_id and b.travel_stop_number = end_stop_number
    where ticket_status = 'PAID'
    group by all
)
select from_station_id,
    (row_number() over (origin order by tickets_sold desc, to_station_id))::int as place,
    to_station_id, tickets_sold, tickets_sold / sum(tickets_sold) over origin as share
from flows
window origin as (partition by from_station_id)
qualify place <= 3
