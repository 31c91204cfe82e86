with daily as (
    select travel_train, (travel_departure::date - ticket_created_at::date)::int as days_ahead,
        count(*) as tickets_sold
    from ticket join travel using (travel_id)
    where ticket_status = 'PAID' and days_ahead is not null
    group by all
)
select *, (sum(tickets_sold) over (train order by days_ahead desc))::bigint as sold_so_far,
    sold_so_far / sum(tickets_sold) over train as sold_share
from daily
window train as (partition by travel_train)
