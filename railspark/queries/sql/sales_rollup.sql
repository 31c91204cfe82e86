with sales as (
    select *, date_trunc('month', ticket_created_at)::date as month
    from ticket left join travel using (travel_id)
),
grains(grain) as (values ('MONTH_TRAIN'), ('MONTH'), ('TRAIN'), ('TOTAL'))
select grain, if(grain like 'MONTH%', month, null) as sale_month,
    if(grain like '%TRAIN', travel_train, null) as travel_train, count(*) as total_tickets,
    (sum(ticket_price) filter (ticket_status = 'PAID'))::decimal(20, 2) as revenue,
    (sum(ticket_price) filter (ticket_status = 'REFUNDED'))::decimal(20, 2) as refunded_amount,
    count(distinct profile_id) as unique_passengers
from sales, grains
group by all
