with paid as (select * from ticket where ticket_status = 'PAID')
select travel_id, travel_train, travel_departure, count(ticket_id) as tickets_sold,
    sum(ticket_price)::decimal(20, 2) as total_revenue, avg(ticket_price) as avg_ticket_price,
    min(ticket_price) as min_ticket_price, max(ticket_price) as max_ticket_price
from travel left join paid using (travel_id)
group by all
