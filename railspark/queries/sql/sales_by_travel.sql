select travel_id, travel_train, count(*) as sold_tickets,
    sum(ticket_price)::decimal(20, 2) as total_revenue, avg(ticket_price) as average_ticket_price
from ticket join travel using (travel_id)
group by all
