with paid as (select * from ticket where ticket_status = 'PAID'),
calls as (
    select * from travel_route join station on station_id = travel_station_stop_id
)
select a.station_name as from_station, a.station_city as from_city,
    b.station_name as to_station, b.station_city as to_city,
    count(*) as tickets_sold, avg(ticket_price) as avg_price,
    min(departure_date) as first_departure, max(departure_date) as last_departure
from paid
join calls a on a.travel_id = paid.travel_id and a.travel_stop_number = start_stop_number
join calls b on b.travel_id = paid.travel_id and b.travel_stop_number = end_stop_number
group by all
