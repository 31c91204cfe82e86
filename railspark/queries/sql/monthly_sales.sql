with sales as (
    select *, ticket_status = 'PAID' as paid, ticket_status = 'REFUNDED' as refunded from ticket
)
select date_trunc('month', ticket_created_at)::timestamp as sale_month, count(*) as total_tickets,
    count(*) filter (paid) as paid_tickets, count(*) filter (refunded) as refunded_tickets,
    (sum(ticket_price) filter (paid))::decimal(20, 2) as revenue,
    (sum(ticket_price) filter (refunded))::decimal(20, 2) as refunded_amount,
    count(distinct profile_id) as unique_passengers,
    avg(ticket_price) filter (paid) as avg_ticket_price
from sales
group by all
